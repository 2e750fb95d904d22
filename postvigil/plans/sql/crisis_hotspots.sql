-- uses: point_details
WITH placed AS (
    SELECT row_id, is_high_risk, floor(latitude)::INT AS cell_lat,
        if(longitude = 180, -180, floor(longitude))::INT AS cell_lon
    FROM point_details
), areas AS (
    SELECT c.cell_lat, c.cell_lon, count(DISTINCT row_id) AS n, count(DISTINCT row_id) FILTER (is_high_risk) AS h,
        (SELECT count(DISTINCT row_id) FILTER (is_high_risk) / count(DISTINCT row_id) FROM placed) AS p
    FROM (SELECT DISTINCT cell_lat, cell_lon FROM placed) c
    JOIN placed o ON abs(o.cell_lat - c.cell_lat) <= 1 AND abs(o.cell_lon - c.cell_lon) IN (0, 1, 359)
    GROUP BY c.cell_lat, c.cell_lon
)
SELECT cell_lat, cell_lon, n AS area_posts, h AS area_high_risk,
    round((h - n * p) / nullif(sqrt(n * p * (1 - p)), 0), 6) AS z_score, coalesce(z_score >= 3, false) AS hotspot
FROM areas
