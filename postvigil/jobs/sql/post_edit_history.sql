WITH marked AS (
    SELECT *, [title, selftext] IS DISTINCT FROM lag([title, selftext]) OVER w AS changed
    FROM (
        SELECT DISTINCT id, fetched_at, fetch_id, coalesce(title, '') AS title, coalesce(selftext, '') AS selftext
        FROM submissions
    )
    WINDOW w AS (PARTITION BY id ORDER BY fetched_at, fetch_id)
)
SELECT id, version, title, selftext, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to,
    count(*) AS fetches, selftext IN ('[removed]', '[deleted]') AS withdrawn
FROM (SELECT *, (sum(changed::INT) OVER (PARTITION BY id ORDER BY fetched_at, fetch_id))::INT AS version FROM marked)
GROUP BY id, version, title, selftext
