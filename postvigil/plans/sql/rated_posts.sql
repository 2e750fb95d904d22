-- Each post with its sentiment and risk level.
-- uses: risk_levels
SELECT post_texts.*, compound, risk_levels.sentiment, risk_level
FROM post_texts JOIN risk_levels USING (row_id) JOIN sentiment_scores USING (row_id)
