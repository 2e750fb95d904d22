-- levenshtein() counts bytes. So in each pair of names, every character is first replaced by one byte of its own.
-- uses: geocode_locations, mappable_places
WITH unknown_names AS (
    SELECT location FROM geocode_locations WHERE status = 'not_found'
    UNION
    SELECT location FROM geocode_responses
    WHERE status = 'not_found'
        AND location NOT IN (SELECT location FROM geocodes)
        AND lower(location) NOT IN (SELECT term FROM watch_terms WHERE list_name = 'generic')
),
pairs AS (
    SELECT asked.location, known.location AS known_location, latitude, longitude, full_address,
        lower(replace(asked.location, 'İ', 'i' || chr(775))) AS one,
        lower(replace(known.location, 'İ', 'i' || chr(775))) AS other
    FROM unknown_names asked, mappable_places known
    WHERE abs(length(one) - length(other)) <= 2
),
measured AS (
    SELECT pairs.*,
        levenshtein(translate(one, one || other, bytes), translate(other, one || other, bytes))::INT AS distance
    FROM pairs, (SELECT string_agg(chr(code::INT), '') AS bytes FROM range(1, 128) codes(code))
)
SELECT location, known_location, distance,
    row_number() OVER (PARTITION BY location ORDER BY distance, known_location)::INT AS rank,
    latitude, longitude, full_address
FROM measured
WHERE distance <= 2
