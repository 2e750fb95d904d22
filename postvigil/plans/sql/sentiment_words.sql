-- Every word of every post, with its lexicon entry and whether it is shouted.
-- uses: post_texts
SELECT row_id, pos, word, kind, weight,
    capitals AND NOT bool_and(capitals) OVER (PARTITION BY row_id) AS shouted,
    min(pos) FILTER (lower(word) = 'but') OVER (PARTITION BY row_id) AS first_but
FROM (
    SELECT row_id, word, (row_number() OVER (PARTITION BY row_id ORDER BY place) - 1)::INT AS pos,
        regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}') AS capitals
    FROM (
        SELECT row_id, generate_subscripts(pieces, 1) AS place,
            trim(unnest(pieces), '!"#$%&''()*+,-./:;<=>?@[\]^_`{|}~') AS word
        FROM (SELECT row_id, string_split_regex(text, '[\t-\r\x{85}\pZ]+') AS pieces FROM post_texts)
    )
    WHERE length(word) >= 2
)
LEFT JOIN sentiment_lexicon ON token = lower(replace(word, 'İ', 'i' || chr(775)))
