-- uses: post_texts, review_labels, risk_levels
WITH missed AS (FROM post_texts JOIN review_labels USING (row_id) WHERE fold = 'train' AND NOT is_high_risk),
stretches AS (
    SELECT string_split(unnest(regexp_extract_all(lowered, '[\pL\pN_'']+( [\pL\pN_'']+)*')), ' ') AS words
    FROM missed
    WHERE label = 'High-Risk'
),
candidates AS (
    SELECT DISTINCT array_to_string(words[start:start + size - 1], ' ') AS term
    FROM (SELECT words, generate_subscripts(words, 1) AS start FROM stretches), (VALUES (2), (3)) sizes(size)
    WHERE start + size - 1 <= len(words)
),
lists AS (
    SELECT list_name, term FROM watch_terms
    UNION
    SELECT 'high', term
    FROM candidates JOIN missed ON contains(lowered, term)
    GROUP BY term
    HAVING count(*) >= 5 AND 100 * count(*) FILTER (label = 'High-Risk') >= 80 * count(*)
),
counted AS (
    SELECT row_id,
        (count(*) FILTER (list_name = 'keyword'))::INT AS keyword_matches,
        (count(*) FILTER (list_name = 'high'))::INT AS high_risk_matches,
        (count(*) FILTER (list_name = 'moderate'))::INT AS moderate_concern_matches
    FROM post_texts LEFT JOIN lists ON contains(lowered, term)
    GROUP BY row_id
)
SELECT counted.*,
    keyword_matches > 0 AS relevant,
    sentiment,
    former.risk_level AS former_level,
    CASE WHEN counted.high_risk_matches > 0 THEN 'High-Risk' ELSE former.risk_level END AS risk_level
FROM counted JOIN risk_levels former USING (row_id)
