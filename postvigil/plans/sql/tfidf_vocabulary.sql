-- uses: term_counts
SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS doc_count,
    ln((1 + (SELECT count(*) FROM posts)) / (1 + count(*))) + 1 AS idf
FROM term_counts
GROUP BY term
ORDER BY occurrences DESC, term
LIMIT 5000
