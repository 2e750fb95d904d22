-- The latest fetch of each post.
-- uses: fetches
SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, fetch_id DESC) = 1
