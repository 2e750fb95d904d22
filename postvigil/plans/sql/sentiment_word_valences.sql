-- uses: sentiment_words
WITH RECURSIVE steps AS (
    SELECT row_id, pos, word, first_but, 0 AS distance,
        weight + if(weight < 0, -1, 1) * if(shouted, 0.733::DOUBLE, 0) AS valence
    FROM sentiment_words
    WHERE kind = 'valence'
    UNION ALL
    SELECT s.row_id, s.pos, s.word, s.first_but, distance + 1,
        CASE
            WHEN b.kind = 'valence' THEN valence
            WHEN b.kind = 'booster' THEN valence + if(valence < 0, -1, 1)
                * (b.weight + if(b.shouted, 0.733::DOUBLE, 0)) * ([1, 0.95, 0.9]::DOUBLE[])[distance + 1]
            WHEN b.kind = 'negator' OR contains(lower(b.word), 'n''t') THEN valence * -0.74
            ELSE valence
        END
    FROM steps s LEFT JOIN sentiment_words b ON b.row_id = s.row_id AND b.pos = s.pos - distance - 1
    WHERE distance < 3
)
SELECT row_id, pos, word,
    valence * CASE WHEN pos < first_but THEN 0.5 WHEN pos > first_but THEN 1.5 ELSE 1 END AS valence
FROM steps
WHERE distance = 3
