-- uses: collect_posts, listing_top_posts
SELECT collect_posts.*, rank FROM collect_posts JOIN listing_top_posts ON id = post_id AND horizon = 'week'
