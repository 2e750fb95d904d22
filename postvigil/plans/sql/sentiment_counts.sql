-- uses: sentiment_scores
SELECT sentiment, count(*) AS count FROM sentiment_scores GROUP BY ALL
