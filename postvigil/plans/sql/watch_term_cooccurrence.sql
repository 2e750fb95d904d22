-- uses: post_texts
WITH held AS (
    SELECT row_id, term, count(*) OVER (PARTITION BY term) AS holders
    FROM post_texts
    JOIN (SELECT DISTINCT term FROM watch_terms WHERE list_name IN ('keyword', 'high', 'moderate'))
        ON contains(lowered, term)
)
SELECT a.term AS term_a, b.term AS term_b, a.holders AS posts_a, b.holders AS posts_b, count(*) AS posts_both,
    count(*) * (SELECT count(*) FROM posts) / (a.holders * b.holders) AS lift
FROM held a JOIN held b ON a.row_id = b.row_id AND a.term < b.term
GROUP BY a.term, b.term, a.holders, b.holders
