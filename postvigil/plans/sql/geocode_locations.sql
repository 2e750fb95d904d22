-- uses: location_mentions, mappable_places
SELECT location, mentions, counts.posts,
    CASE
        WHEN lower(location) IN (SELECT term FROM watch_terms WHERE list_name = 'generic') THEN 'generic'
        WHEN latitude IS NOT NULL THEN 'found'
        ELSE 'not_found'
    END AS status,
    latitude, longitude, full_address
FROM (SELECT location, count(*) AS mentions, count(DISTINCT row_id) AS posts FROM location_mentions GROUP BY 1) counts
LEFT JOIN mappable_places USING (location)
