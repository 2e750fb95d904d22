-- uses: sentiment_word_valences
WITH sums AS (
    SELECT row_id,
        round(coalesce(sum(valence), 0), 9) AS s,
        round(coalesce(sum(valence + 1) FILTER (valence > 0), 0), 9) AS p,
        round(coalesce(sum(1 - valence) FILTER (valence < 0), 0), 9) AS n,
        count(*) FILTER (coalesce(valence, 0) = 0) AS z
    FROM sentiment_words LEFT JOIN sentiment_word_valences USING (row_id, pos)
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
