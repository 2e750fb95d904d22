-- Every fetch that passes the screen, as a cleaned post.
-- uses: fetches, cleaned_texts
SELECT post_records.*, cleaned_content
FROM post_records JOIN cleaned_texts ON source = 'fetch' AND source_id = fetch_id
WHERE fetch_id IN (SELECT fetch_id FROM fetches WHERE is_relevant AND is_requested)
