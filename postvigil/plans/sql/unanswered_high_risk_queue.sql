-- uses: current_posts
SELECT post_id, subreddit, "timestamp", count(*)::INT AS high_risk_matches,
    row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, "timestamp" DESC, row_id)::INT AS queue_position
FROM current_posts JOIN watch_terms ON list_name = 'high' AND contains(lowered, term)
WHERE comments = 0
GROUP BY row_id, post_id, subreddit, "timestamp"
