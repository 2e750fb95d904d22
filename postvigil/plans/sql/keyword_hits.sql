-- One row per post and keyword it holds.
-- uses: latest_fetches
SELECT id, fetch_id, subreddit, is_requested, term, ord
FROM latest_fetches JOIN watch_terms ON list_name = 'keyword' AND contains(lowered, term)
