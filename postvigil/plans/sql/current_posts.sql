-- The last row of each post.
-- uses: post_texts
SELECT * FROM post_texts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY row_id DESC) = 1
