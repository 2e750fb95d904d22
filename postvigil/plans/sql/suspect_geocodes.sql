-- uses: point_details
SELECT location, count(*) AS shared_posts, count(*) FILTER (nearest_km > 1000) AS far_posts,
    shared_posts >= 3 AND far_posts > shared_posts / 2 AS suspect
FROM (
    SELECT a.location, min(2 * 6371 * asin(least(list_distance(a.direction, b.direction) / 2, 1))) AS nearest_km
    FROM point_details a JOIN point_details b ON a.row_id = b.row_id AND a.location <> b.location
    GROUP BY a.row_id, a.location
)
GROUP BY location
