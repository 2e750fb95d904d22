-- uses: location_mentions, mappable_places
SELECT location, count(*) AS mentions, latitude, longitude, full_address
FROM location_mentions JOIN mappable_places USING (location)
GROUP BY ALL
