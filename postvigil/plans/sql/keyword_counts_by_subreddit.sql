-- uses: keyword_hits
SELECT community AS subreddit, term, count(*) AS posts, count(*) / total AS share, is_requested AS requested
FROM keyword_hits
JOIN (SELECT lower(subreddit) AS community, count(*) AS total FROM latest_fetches GROUP BY 1)
    ON community = lower(keyword_hits.subreddit)
GROUP BY community, term, total, is_requested
