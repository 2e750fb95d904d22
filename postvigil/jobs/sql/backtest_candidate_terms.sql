-- uses: post_texts, review_labels
WITH judged AS (FROM post_texts LEFT JOIN review_labels USING (row_id)),
stretches AS (
    SELECT string_split(unnest(regexp_extract_all(lowered, '[\pL\pN_'']+( [\pL\pN_'']+)*')), ' ') AS words
    FROM judged
    WHERE fold = 'train' AND label = 'High-Risk'
),
candidates AS (
    SELECT DISTINCT array_to_string(words[start:start + size - 1], ' ') AS term
    FROM (SELECT words, generate_subscripts(words, 1) AS start FROM stretches), (VALUES (2), (3)) sizes(size)
    WHERE start + size - 1 <= len(words)
)
SELECT term,
    count(*) AS posts,
    count(*) FILTER (NOT is_high_risk) AS new_posts,
    count(*) FILTER (fold = 'test') AS test_posts,
    count(*) FILTER (fold = 'test' AND label = 'High-Risk') AS test_high_risk,
    test_high_risk / nullif(test_posts, 0) AS test_precision
FROM candidates JOIN judged ON contains(lowered, term)
GROUP BY term
