-- uses: post_texts, review_labels
SELECT term, count(*) AS posts, avg(confirmed) AS confirmed_share,
    count(*) FILTER (terms = 1) AS sole_posts, avg(confirmed) FILTER (terms = 1) AS sole_confirmed_share
FROM (
    SELECT term, (label = 'High-Risk')::INT AS confirmed, count(*) OVER (PARTITION BY row_id) AS terms
    FROM post_texts JOIN review_labels USING (row_id) JOIN watch_terms ON list_name = 'high' AND contains(lowered, term)
)
GROUP BY term
