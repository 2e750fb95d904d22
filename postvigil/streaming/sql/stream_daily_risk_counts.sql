-- uses: rated_posts
SELECT day, subreddit, risk_level, count(*) AS posts, count(*) FILTER (sentiment = 'Negative') AS negative_posts
FROM rated_posts
GROUP BY ALL
