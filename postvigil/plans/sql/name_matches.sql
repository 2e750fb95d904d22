-- Every run of one to three words that is in the gazetteer.
-- uses: post_words
SELECT row_id, pos, pos + size - 1 AS last_pos, alias, kind
FROM (
    SELECT row_id, pos, unnest([1, 2, 3]) AS size, unnest(runs) AS alias
    FROM (
        SELECT row_id, pos,
            word || ' ' || lead(word) OVER w AS two_words,
            [word, two_words, two_words || ' ' || lead(word, 2) OVER w] AS runs
        FROM post_words
        WINDOW w AS (PARTITION BY row_id ORDER BY pos)
    )
)
JOIN gazetteer USING (alias)
