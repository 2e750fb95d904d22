-- uses: current_posts
WITH daily AS (SELECT subreddit, day, count(*) AS n FROM current_posts WHERE is_high_risk GROUP BY ALL)
SELECT d.subreddit, d.day, d.n AS high_risk_posts,
    avg(coalesce(e.n, 0)) AS baseline_mean, stddev_pop(coalesce(e.n, 0)) AS baseline_sd,
    round((d.n - baseline_mean) / greatest(baseline_sd, 1), 6) AS z_score
FROM (SELECT *, day - unnest(range(1, 29))::INT AS earlier_day FROM daily) d
LEFT JOIN daily e ON e.subreddit = d.subreddit AND e.day = d.earlier_day
WHERE d.day >= (SELECT min(day) + 28 FROM current_posts)
GROUP BY d.subreddit, d.day, d.n
HAVING z_score >= 3
