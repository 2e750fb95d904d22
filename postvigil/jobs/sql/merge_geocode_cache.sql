WITH answers AS (
    SELECT location, answer.latitude, answer.longitude, answer.address AS full_address, answered_at,
        if(location IN (SELECT location FROM geocodes), 'updated', 'inserted') AS origin
    FROM geocode_responses
    WHERE status = 'ok' AND answer.latitude IS NOT NULL AND answer.longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY answered_at DESC, response_id DESC) = 1
)
SELECT *
FROM (FROM answers UNION ALL SELECT *, NULL, 'kept' FROM geocodes WHERE location NOT IN (SELECT location FROM answers))
WHERE lower(location) NOT IN (SELECT term FROM watch_terms WHERE list_name = 'generic')
