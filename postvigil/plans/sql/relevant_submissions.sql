-- uses: keyword_hits
SELECT id, subreddit, string_agg(term, ', ' ORDER BY ord) AS keywords, count(*)::INT AS keyword_count
FROM keyword_hits
GROUP BY ALL
