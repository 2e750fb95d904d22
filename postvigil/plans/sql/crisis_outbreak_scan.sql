-- uses: point_details, current_posts
WITH cases AS (
    SELECT row_id, latitude, longitude, direction, utc::DATE AS day FROM point_details
    WHERE is_high_risk AND row_id IN (SELECT row_id FROM current_posts)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY pos) = 1
), circled AS (
    SELECT s.latitude, s.longitude, radius_km, c.row_id, c.day,
        count(*) OVER (PARTITION BY s.latitude, s.longitude, radius_km) AS ever
    FROM (SELECT DISTINCT latitude, longitude, direction FROM cases) s, unnest([0, 50, 100, 200]) r(radius_km), cases c
    WHERE 2 * 6371 * asin(least(list_distance(s.direction, c.direction) / 2, 1)) <= radius_km + 1e-9
), days AS (
    SELECT DISTINCT latitude, longitude, radius_km, day FROM circled
), spans AS (
    SELECT latitude, longitude, a.day AS first_day, b.day AS last_day, radius_km, count(*) AS observed,
        list(c.row_id) AS members, any_value(ever) AS ever
    FROM days a JOIN days b USING (latitude, longitude, radius_km) JOIN circled c USING (latitude, longitude, radius_km)
    WHERE b.day - a.day BETWEEN 0 AND 6 AND c.day BETWEEN a.day AND b.day
    GROUP BY ALL
), weighed AS (
    SELECT *, ever * (SELECT count(*) FROM cases WHERE day BETWEEN first_day AND last_day) / n AS expected
    FROM spans, (SELECT count(*) AS n FROM cases)
), scored AS (
    SELECT *, round(observed * ln(observed / expected) + (n - observed) * ln((n - observed) / (n - expected)), 6) AS score
    FROM weighed WHERE observed >= 3 AND observed > expected
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, radius_km, first_day, last_day, latitude, longitude) AS place
    FROM scored
), beaten AS (
    SELECT place FROM (SELECT place, unnest(members) AS row_id FROM ranked)
    QUALIFY place > min(place) OVER (PARTITION BY row_id)
)
SELECT latitude, longitude, first_day, last_day, radius_km, observed, expected, score
FROM ranked WHERE place NOT IN (FROM beaten)
