-- uses: post_words
WITH addresses AS (
    SELECT DISTINCT full_address,
        [
            lower(array_to_string(regexp_extract_all(part, '[\pL\pN_]+'), ' '))
            FOR part IN string_split(full_address, ',') IF regexp_matches(part, '\pL')
        ] AS parts
    FROM geocodes
),
names AS (
    SELECT array_to_string(parts[:last], ' ') AS name, len(string_split(name, ' '))::INT AS words,
        count(*)::INT AS addresses, min(full_address) AS full_address
    FROM (SELECT *, generate_subscripts(parts, 1) AS last FROM addresses)
    WHERE last > 1
    GROUP BY ALL
),
texts AS (SELECT row_id, list(lower(word) ORDER BY pos) AS all_words FROM post_words GROUP BY row_id),
matches AS (
    SELECT row_id, pos, words, name, addresses, full_address
    FROM post_words JOIN names ON lower(word) = split_part(name, ' ', 1) JOIN texts USING (row_id)
    WHERE array_to_string(all_words[pos + 1:pos + words], ' ') = name
)
FROM matches m
WHERE NOT EXISTS (
    FROM matches o
    WHERE o.row_id = m.row_id AND o.pos <= m.pos AND o.pos + o.words >= m.pos + m.words AND o.words > m.words
)
