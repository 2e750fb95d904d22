-- uses: latest_fetches
SELECT term, count(id) AS posts, count(id) FILTER (NOT is_relevant) AS missed_posts,
    missed_posts / nullif(count(id), 0) AS missed_share
FROM (FROM watch_terms WHERE list_name = 'high') LEFT JOIN latest_fetches ON contains(lowered, term)
GROUP BY term
