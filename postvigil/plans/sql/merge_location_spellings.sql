-- uses: point_details
SELECT latitude, longitude, location, full_address, spellings, mentions, totals.posts
FROM (
    SELECT latitude, longitude, count(DISTINCT location)::INT AS spellings, count(*) AS mentions,
        count(DISTINCT row_id) AS posts
    FROM point_details GROUP BY ALL
) totals
JOIN (
    SELECT latitude, longitude, location, full_address
    FROM point_details GROUP BY latitude, longitude, location, full_address
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY count(*) DESC, location) = 1
) USING (latitude, longitude)
