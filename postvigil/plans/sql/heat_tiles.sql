-- uses: heat_points
SELECT zoom,
    least(greatest(floor(n * (longitude + 180) / 360), 0), n - 1)::INT AS tile_x,
    least(greatest(floor(n * (1 - asinh(tan(radians(latitude))) / pi()) / 2), 0), n - 1)::INT AS tile_y,
    count(*) AS points, round(sum(weight), 2) AS heat_weight
FROM (SELECT *, 2 ** zoom AS n FROM (SELECT *, unnest(range(11))::INT AS zoom FROM heat_points))
GROUP BY ALL
