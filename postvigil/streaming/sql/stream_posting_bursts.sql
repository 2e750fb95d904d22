-- uses: post_texts
WITH marked AS (
    SELECT *, coalesce(utc >= lag(utc) OVER (PARTITION BY author ORDER BY utc, row_id) + INTERVAL 6 HOUR, true) AS opens
    FROM post_texts
    WHERE author NOT IN ('[deleted]', 'unknown')
)
SELECT min(row_id) AS first_row_id, min("timestamp") AS started_at, max("timestamp") AS ended_at,
    count(DISTINCT post_id) AS posts, count(DISTINCT post_id) FILTER (is_high_risk) AS high_risk_posts
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY author ORDER BY utc, row_id) AS burst FROM marked)
GROUP BY author, burst
HAVING count(DISTINCT post_id) >= 2
