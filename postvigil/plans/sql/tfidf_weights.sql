-- uses: tfidf_vocabulary
SELECT row_id, term, tf, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY row_id)) AS weight
FROM term_counts JOIN tfidf_vocabulary USING (term)
