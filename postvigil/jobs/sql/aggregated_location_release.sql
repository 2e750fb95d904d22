-- uses: point_details
SELECT (floor(latitude / 5) * 5)::INT AS cell_lat, (floor(longitude / 5) * 5)::INT AS cell_lon,
    date_trunc('month', utc)::DATE AS month, count(DISTINCT author) AS authors,
    count(DISTINCT row_id) AS posts, count(DISTINCT row_id) FILTER (is_high_risk) AS high_risk_posts
FROM point_details
WHERE author NOT IN ('[deleted]', 'unknown')
GROUP BY ALL
HAVING count(DISTINCT author) >= 5
