-- uses: point_details
WITH places AS (
    SELECT direction, count(*) AS points, sum(weight) AS weight,
        unnest(range(floor(2 * latitude)::INT + 177, floor(2 * latitude)::INT + 184))::INT AS grid_row
    FROM point_details GROUP BY direction, latitude
), cells AS (
    SELECT (cell // 720)::INT AS grid_row, (cell % 720)::INT AS grid_col,
        radians(-89.75 + grid_row / 2) AS lat, radians(-179.75 + grid_col / 2) AS lon,
        [cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)] AS centre
    FROM range(360 * 720) AS grid(cell)
)
SELECT grid_row, grid_col, sum(points)::BIGINT AS points, sum(weight * (1 - (km / 100) ** 2) ** 2) AS density
FROM (
    SELECT *, 2 * 6371 * asin(least(list_distance(direction, centre) / 2, 1)) AS km
    FROM places JOIN cells USING (grid_row)
)
WHERE km < 100
GROUP BY ALL
