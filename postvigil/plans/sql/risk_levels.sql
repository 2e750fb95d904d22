-- uses: sentiment_scores
SELECT row_id,
    (count(*) FILTER (list_name = 'high'))::INT AS high_risk_matches,
    (count(*) FILTER (list_name = 'moderate'))::INT AS moderate_concern_matches,
    sentiment,
    CASE
        WHEN high_risk_matches > 0 THEN 'High-Risk'
        WHEN moderate_concern_matches > 0 OR sentiment = 'Negative' THEN 'Moderate Concern'
        ELSE 'Low Concern'
    END AS risk_level
FROM post_texts JOIN sentiment_scores USING (row_id) LEFT JOIN watch_terms ON contains(lowered, term)
GROUP BY row_id, sentiment
