-- uses: term_counts
WITH weekly AS (SELECT week, term, count(*) AS holders FROM term_counts GROUP BY ALL),
compared AS (
    SELECT w.week, w.term, w.holders, coalesce(sum(e.holders), 0)::BIGINT AS earlier_posts,
        (w.holders + 1) / (earlier_posts + 1) AS rise
    FROM weekly w LEFT JOIN weekly e ON e.term = w.term AND e.week BETWEEN w.week - 28 AND w.week - 7
    WHERE w.holders >= 3 AND w.week >= (SELECT min(week) + 28 FROM post_texts)
    GROUP BY w.week, w.term, w.holders
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week ORDER BY rise DESC, holders DESC, term)::INT AS rank
    FROM compared QUALIFY rank <= 20
)
SELECT week, rank, term, holders AS posts, earlier_posts,
    rise * (SELECT count(*) + 1 FROM post_texts p WHERE p.week BETWEEN r.week - 28 AND r.week - 7)
        / (SELECT count(*) + 1 FROM post_texts p WHERE p.week = r.week) AS lift
FROM ranked r
