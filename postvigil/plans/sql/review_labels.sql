-- The latest label of each reviewed row.
SELECT row_id, label, fold
FROM post_reviews
WHERE label IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC, review_id DESC) = 1
