-- uses: post_texts
SELECT p.row_id, subreddit, count(DISTINCT review_id) AS timely_reviews, min(reviewed_at) AS first_reviewed_at,
    timely_reviews = 0 AS overdue
FROM post_texts p
LEFT JOIN post_reviews r ON r.row_id = p.row_id AND epoch_us(reviewed_at) - epoch_us(utc) BETWEEN 0 AND 86400000000
WHERE is_high_risk
GROUP BY p.row_id, subreddit
