-- Like sentiment_words, but emoticons keep their punctuation, and the words of a chosen phrase have their part in it.
-- uses: post_texts
WITH RECURSIVE pieces AS (
    SELECT row_id, generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
    FROM (SELECT row_id, string_split_regex(text, '[\t-\r\x{85}\pZ]+') AS pieces FROM post_texts)
), words AS (
    SELECT row_id, word, lower(replace(word, 'İ', 'i' || chr(775))) AS lowered,
        row_number() OVER (PARTITION BY row_id ORDER BY place) - 1 AS pos,
        regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}') AS capitals
    FROM (
        SELECT row_id, place, if(token IS NULL, trim(piece, '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~'), piece) AS word
        FROM pieces LEFT JOIN sentiment_lexicon ON token = lower(piece)
    )
    WHERE length(word) >= 2
), matches AS (
    SELECT row_id, pos AS start, pos + len(string_split(phrase, ' ')) AS stop, kind, weight
    FROM (
        SELECT row_id, pos, lowered || ' ' || lead(lowered) OVER post AS two, lead(lowered, 2) OVER post AS third
        FROM words WINDOW post AS (PARTITION BY row_id ORDER BY pos)
    )
    JOIN sentiment_phrases ON phrase IN (two, two || ' ' || third)
), idioms AS (
    SELECT DISTINCT row_id, 0::BIGINT AS start, 0::BIGINT AS stop, 0::DOUBLE AS weight FROM matches
    UNION ALL
    SELECT m.row_id, m.start, m.stop, m.weight
    FROM idioms chosen JOIN matches m ON m.row_id = chosen.row_id AND m.start >= chosen.stop AND m.kind = 'idiom'
    QUALIFY row_number() OVER (PARTITION BY m.row_id ORDER BY m.start, m.stop DESC) = 1
), free_dampers AS (
    SELECT * FROM matches m
    WHERE kind = 'damper'
        AND NOT EXISTS (FROM idioms i WHERE i.row_id = m.row_id AND i.start < m.stop AND m.start < i.stop)
), dampers AS (
    SELECT DISTINCT row_id, 0::BIGINT AS start, 0::BIGINT AS stop, 0::DOUBLE AS weight FROM matches
    UNION ALL
    SELECT m.row_id, m.start, m.stop, m.weight
    FROM dampers chosen JOIN free_dampers m ON m.row_id = chosen.row_id AND m.start >= chosen.stop
    QUALIFY row_number() OVER (PARTITION BY m.row_id ORDER BY m.start, m.stop DESC) = 1
), parts AS (
    SELECT row_id, pos, if(pos = start, 'valence', 'phrase') AS kind, weight FROM idioms, range(start, stop) t(pos)
    UNION ALL
    SELECT row_id, pos, if(pos = start + 1, 'booster', 'phrase'), weight FROM dampers, range(start, stop) t(pos)
)
SELECT row_id, pos, lowered, coalesce(p.kind, l.kind) AS kind, coalesce(p.weight, l.weight) AS weight,
    capitals AND NOT bool_and(capitals) OVER (PARTITION BY row_id) AS shouted,
    min(pos) FILTER (lowered = 'but') OVER (PARTITION BY row_id) AS first_but,
    [lag(lowered, 1, '') OVER post, lag(lowered, 2, '') OVER post] AS earlier
FROM words LEFT JOIN parts p USING (row_id, pos) LEFT JOIN sentiment_lexicon l ON token = lowered
WINDOW post AS (PARTITION BY row_id ORDER BY pos)
