-- uses: risk_levels, tfidf_top_terms
SELECT row_id, post_id, subreddit, text AS full_text, compound AS compound_score, risk_levels.sentiment,
    high_risk_matches, moderate_concern_matches, coalesce(terms, '') AS top_terms, risk_level
FROM post_texts
JOIN sentiment_scores USING (row_id)
JOIN risk_levels USING (row_id)
LEFT JOIN (SELECT row_id, string_agg(term, ', ' ORDER BY rank) AS terms FROM tfidf_top_terms GROUP BY 1) USING (row_id)
