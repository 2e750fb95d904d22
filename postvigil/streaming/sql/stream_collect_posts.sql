-- uses: cleaned_records
SELECT fetch_id, post_id, "timestamp", subreddit, likes, comments, cleaned_content FROM cleaned_records
