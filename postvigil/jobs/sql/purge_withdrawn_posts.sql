WITH bodies AS (
    SELECT id AS post_id, selftext AS body FROM submissions
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
    UNION ALL
    SELECT post_id, content FROM posts WHERE post_id NOT IN (SELECT id FROM submissions)
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY row_id DESC) = 1
)
SELECT post_id, trim(body, '[]') AS reason,
    (SELECT count(*) FROM posts p WHERE p.post_id = b.post_id) AS archive_rows,
    (SELECT count(*) FROM submissions WHERE id = b.post_id) AS fetch_rows,
    (SELECT count(*) FROM post_reviews JOIN posts p USING (row_id) WHERE p.post_id = b.post_id) AS review_rows
FROM bodies b
WHERE body IN ('[deleted]', '[removed]')
