-- All mentioned places, most mentioned first.
-- uses: location_mentions
SELECT row_number() OVER (ORDER BY count(*) DESC, min([row_id, pos]))::INT AS rank, location, count(*) AS mentions
FROM location_mentions
GROUP BY location
