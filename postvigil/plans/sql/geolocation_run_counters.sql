-- uses: location_mentions, mappable_places
SELECT (SELECT count(*) FROM posts) AS posts_loaded, count(DISTINCT row_id) AS posts_with_location,
    count(*) AS mentions, count(DISTINCT location) AS unique_locations,
    count(DISTINCT location) FILTER (latitude IS NOT NULL) AS geocoded_locations, count(latitude) AS points
FROM location_mentions LEFT JOIN mappable_places USING (location)
