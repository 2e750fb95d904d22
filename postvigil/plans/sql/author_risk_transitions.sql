-- uses: current_posts, risk_levels
SELECT from_level, to_level, count(*) AS transitions, count(DISTINCT author) AS authors,
    count(*) / sum(count(*)) OVER (PARTITION BY from_level) AS share, median(gap) AS median_gap_hours
FROM (
    SELECT author, lag(risk_level) OVER w AS from_level, risk_level AS to_level,
        (epoch_us(utc) - epoch_us(lag(utc) OVER w)) / 36e8 AS gap
    FROM current_posts JOIN risk_levels USING (row_id)
    WHERE author NOT IN ('[deleted]', 'unknown')
    WINDOW w AS (PARTITION BY author ORDER BY utc, row_id)
)
WHERE from_level IS NOT NULL
GROUP BY from_level, to_level
