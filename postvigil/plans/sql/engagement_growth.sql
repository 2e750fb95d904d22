SELECT id, count(*) AS fetches,
    (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 36e8 AS hours,
    last(score ORDER BY place)::BIGINT - first(score ORDER BY place) AS likes_gained,
    last(num_comments ORDER BY place)::BIGINT - first(num_comments ORDER BY place) AS comments_gained,
    likes_gained / hours AS likes_per_hour,
    max(rate) AS peak_likes_per_hour
FROM (
    SELECT *, row_number() OVER w AS place,
        (score::BIGINT - lag(score) OVER w)
            / nullif((epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w)) / 36e8, 0) AS rate
    FROM (SELECT DISTINCT * FROM submissions WHERE score IS NOT NULL AND num_comments IS NOT NULL)
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
)
GROUP BY id
HAVING min(fetched_at) < max(fetched_at)
