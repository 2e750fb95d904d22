-- uses: tfidf_weights
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY weight DESC, term DESC)::INT AS rank, term, weight
FROM tfidf_weights
QUALIFY rank <= 10
