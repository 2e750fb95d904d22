-- uses: latest_fetches, listing_top_posts
SELECT lower(subreddit) AS subreddit,
    CASE
        WHEN created_utc >= 0 AND created_utc < 253402300800
        THEN strftime(date_trunc('week', make_timestamp(floor(created_utc)::BIGINT * 1000000)), '%Y-%m-%d')
        ELSE 'unknown'
    END AS week,
    count(*) AS posts,
    sum(times)::BIGINT AS fetches,
    max(fetched_at) AS last_fetched,
    max(coalesce(score, 0)) AS max_likes,
    count(*) FILTER (is_requested AND id IN (SELECT id FROM listing_top_posts WHERE horizon = 'week')) AS listed
FROM latest_fetches JOIN (SELECT id, count(*) AS times FROM fetches GROUP BY id) USING (id)
GROUP BY 1, 2
