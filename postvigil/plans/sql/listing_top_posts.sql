-- uses: latest_fetches
SELECT horizon, lower(subreddit) AS subreddit,
    row_number() OVER (PARTITION BY horizon, lower(subreddit) ORDER BY coalesce(score, 0) DESC, id)::INT AS rank,
    id, coalesce(score, 0) AS likes
FROM latest_fetches
JOIN (VALUES ('hour', 1), ('day', 24), ('week', 168), ('month', 720), ('year', 8760), ('all', NULL)) h(horizon, hours)
    ON hours IS NULL OR created_utc >= (SELECT epoch_us(max(fetched_at)) FROM submissions) / 1e6 - hours * 3600
QUALIFY rank <= 100
