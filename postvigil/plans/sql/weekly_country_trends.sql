-- uses: point_details, archive_weeks
SELECT *, high_risk_posts - lag(high_risk_posts) OVER w AS change,
    sum(high_risk_posts) OVER (w ROWS 3 PRECEDING) / nullif(sum(weekly.posts) OVER (w ROWS 3 PRECEDING), 0)
        AS high_risk_share_4w
FROM (
    SELECT country, week, count(DISTINCT row_id) AS posts,
        count(DISTINCT row_id) FILTER (is_high_risk) AS high_risk_posts
    FROM (SELECT week, unnest((SELECT list(DISTINCT country) FROM point_details)) AS country FROM archive_weeks)
    LEFT JOIN point_details USING (country, week)
    GROUP BY ALL
) weekly
WINDOW w AS (PARTITION BY country ORDER BY week)
