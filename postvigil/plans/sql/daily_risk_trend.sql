-- uses: rated_posts
SELECT *, sum(high_risk) OVER w / nullif(sum(daily.posts) OVER w, 0) AS high_risk_share_7d
FROM (
    SELECT subreddit, day, count(row_id) AS posts,
        count(*) FILTER (risk_level = 'High-Risk') AS high_risk,
        count(*) FILTER (risk_level = 'Moderate Concern') AS moderate_concern,
        avg(compound) AS mean_compound
    FROM (
        SELECT subreddit, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM rated_posts GROUP BY subreddit
    )
    LEFT JOIN rated_posts USING (subreddit, day)
    GROUP BY ALL
) daily
WINDOW w AS (PARTITION BY subreddit ORDER BY day ROWS 6 PRECEDING)
