-- uses: term_counts
SELECT term, sum(tf)::BIGINT AS occurrences, count(*) AS doc_count,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM term_counts
GROUP BY term
