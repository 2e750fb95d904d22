-- uses: post_texts
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 86400) AS window_end, term,
    count(DISTINCT post_id) AS posts
FROM (
    SELECT post_id, term, (floor(epoch_us(utc) / 216e8) - unnest(range(4))) * 21600 AS start
    FROM post_texts JOIN watch_terms ON list_name = 'keyword' AND contains(lowered, term)
)
GROUP BY start, term
