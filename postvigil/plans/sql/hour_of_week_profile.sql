-- uses: post_texts
SELECT (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour,
    count(row_id) AS posts, count(*) FILTER (is_high_risk) AS high_risk_posts,
    avg(is_high_risk::INT) AS high_risk_share,
    high_risk_share / nullif((SELECT avg(is_high_risk::INT) FROM post_texts), 0) AS lift
FROM range(168) AS hours(slot) LEFT JOIN post_texts ON slot = (isodow(utc) - 1) * 24 + hour(utc)
GROUP BY slot
