-- uses: post_records, latest_fetches
SELECT post_records.* EXCLUDE (fetch_id), fetched_at,
    if(post_id IN (SELECT post_id FROM posts), 'updated', 'inserted') AS origin
FROM post_records JOIN latest_fetches USING (fetch_id)
UNION ALL
SELECT * EXCLUDE (row_id), NULL, 'kept'
FROM posts
WHERE row_id IN (SELECT max(row_id) FROM posts GROUP BY post_id) AND post_id NOT IN (SELECT id FROM submissions)
