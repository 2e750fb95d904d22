-- uses: rated_posts
SELECT coalesce(r.subreddit, '(all)') AS subreddit, coalesce(r.month, '(all)') AS month,
    coalesce(r.sentiment, '(all)') AS sentiment, coalesce(r.risk_level, '(all)') AS risk_level,
    count(*) AS posts,
    count(DISTINCT author) FILTER (author NOT IN ('[deleted]', 'unknown')) AS authors,
    coalesce(sum(likes), 0)::BIGINT AS total_likes,
    coalesce(sum(comments), 0)::BIGINT AS total_comments,
    avg(compound) AS mean_compound
FROM (SELECT *, strftime(utc, '%Y-%m') AS month FROM rated_posts) r
GROUP BY CUBE (r.subreddit, r.month, r.sentiment, r.risk_level)
HAVING count(*) > 0
