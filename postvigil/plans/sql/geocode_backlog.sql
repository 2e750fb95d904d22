-- uses: geocode_locations
SELECT location, mentions, count(DISTINCT response_id) AS failed_attempts, max(answered_at) AS last_attempt_at
FROM geocode_locations g LEFT JOIN geocode_responses USING (location)
WHERE g.status = 'not_found' AND location NOT IN (
    SELECT location FROM geocode_responses
    WHERE status = 'not_found' OR (status = 'ok' AND answer.latitude + answer.longitude IS NOT NULL)
)
GROUP BY ALL
