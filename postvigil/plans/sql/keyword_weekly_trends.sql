-- uses: archive_weeks
SELECT term, week, holders AS posts, holders / nullif(everyone, 0) AS share,
    (holders - lag(holders) OVER w) / nullif(lag(holders) OVER w, 0) AS growth
FROM (
    SELECT term, week, count(*) FILTER (contains(lowered, term)) AS holders, count(row_id) AS everyone
    FROM (
        SELECT week, unnest((SELECT list(term) FROM watch_terms WHERE list_name = 'keyword')) AS term
        FROM archive_weeks
    )
    LEFT JOIN post_texts USING (week)
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY term ORDER BY week)
