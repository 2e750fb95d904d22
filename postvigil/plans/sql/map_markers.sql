-- uses: ranked_locations, mappable_places
SELECT rank, location, mentions, latitude, longitude,
    '<strong>' || location || '</strong><br>Mentions: ' || mentions AS popup
FROM ranked_locations JOIN mappable_places USING (location)
WHERE rank <= 10
