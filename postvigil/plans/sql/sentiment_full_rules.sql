-- uses: sentiment_phrase_words
WITH RECURSIVE steps AS (
    SELECT row_id, pos, earlier, 0 AS distance,
        weight + if(weight < 0, -1, 1) * if(shouted, 0.733::DOUBLE, 0) AS valence
    FROM sentiment_phrase_words
    WHERE kind = 'valence'
    UNION ALL
    SELECT s.row_id, s.pos, s.earlier, distance + 1,
        CASE
            WHEN b.kind IN ('valence', 'phrase') THEN valence
            WHEN b.kind = 'booster' THEN valence + if(valence < 0, -1, 1)
                * (b.weight + if(b.shouted, 0.733::DOUBLE, 0)) * ([1, 0.95, 0.9]::DOUBLE[])[distance + 1]
            WHEN b.kind = 'negator' AND b.lowered = 'never' AND list_has_any(s.earlier[1:distance], ['so', 'this'])
                THEN valence * [1.5, 1.25][distance]
            WHEN b.kind = 'negator' OR contains(b.lowered, 'n''t') THEN valence * -0.74
            ELSE valence
        END
    FROM steps s LEFT JOIN sentiment_phrase_words b ON b.row_id = s.row_id AND b.pos = s.pos - distance - 1
    WHERE distance < 3
), rated AS (
    SELECT w.row_id,
        coalesce(s.valence, 0)
            * if(b.lowered = 'least' AND b.kind IS NULL AND w.earlier[2] NOT IN ('at', 'very'), -0.74, 1)
            * CASE WHEN w.pos < w.first_but THEN 0.5 WHEN w.pos > w.first_but THEN 1.5 ELSE 1 END AS valence
    FROM sentiment_phrase_words w
    LEFT JOIN (FROM steps WHERE distance = 3) s ON s.row_id = w.row_id AND s.pos = w.pos
    LEFT JOIN sentiment_phrase_words b ON b.row_id = w.row_id AND b.pos = w.pos - 1
), sums AS (
    SELECT row_id,
        round(sum(valence), 9) AS s,
        round(coalesce(sum(valence + 1) FILTER (valence > 0), 0), 9) AS p,
        round(coalesce(sum(1 - valence) FILTER (valence < 0), 0), 9) AS n,
        count(*) FILTER (valence = 0) AS z
    FROM rated
    GROUP BY row_id
), emphasised AS (
    SELECT row_id, z,
        len(regexp_extract_all(text, '\?')) AS questions,
        0.292::DOUBLE * least(len(regexp_extract_all(text, '!')), 4)
            + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18::DOUBLE * questions ELSE 0 END AS e,
        coalesce(s + sign(s) * e, 0) AS net,
        p + if(p > n, e, 0) AS good,
        n + if(n > p, e, 0) AS bad
    FROM post_texts LEFT JOIN sums USING (row_id)
)
SELECT row_id,
    coalesce(bad / (good + bad + z), 0) AS neg,
    coalesce(z / (good + bad + z), 0) AS neu,
    coalesce(good / (good + bad + z), 0) AS pos,
    round(net / sqrt(net * net + 15), 4) AS compound,
    CASE WHEN compound >= 0.05 THEN 'Positive' WHEN compound <= -0.05 THEN 'Negative' ELSE 'Neutral' END AS sentiment
FROM emphasised
