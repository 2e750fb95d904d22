-- uses: location_mentions, mappable_places
SELECT row_id, pos, location, latitude, longitude,
    round(1 + least(coalesce(likes, 0), 100) / 20 + least(coalesce(comments, 0), 50) / 10, 2) AS weight
FROM location_mentions JOIN mappable_places USING (location) JOIN posts USING (row_id)
