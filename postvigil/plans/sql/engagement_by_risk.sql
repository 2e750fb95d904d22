-- uses: current_posts, risk_levels
SELECT subreddit, risk_level, count(*) AS posts,
    avg(likes) AS mean_likes, median(likes::DOUBLE) AS median_likes,
    avg(comments) AS mean_comments, median(comments::DOUBLE) AS median_comments,
    avg((comments = 0)::INT) AS unanswered_share
FROM current_posts JOIN risk_levels USING (row_id)
GROUP BY ALL
