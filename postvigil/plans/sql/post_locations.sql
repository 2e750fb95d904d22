-- uses: location_mentions
SELECT row_id, post_id, coalesce(string_agg(location, ', ' ORDER BY pos), '') AS locations,
    count(location)::INT AS mentions
FROM posts LEFT JOIN location_mentions USING (row_id)
GROUP BY ALL
