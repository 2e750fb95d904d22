-- uses: tfidf_weights, risk_levels
SELECT risk_level, row_number() OVER (PARTITION BY risk_level ORDER BY round(margin, 12) DESC, term)::INT AS rank,
    term, mean_weight, margin
FROM (
    SELECT risk_level, term, weight / size AS mean_weight,
        mean_weight - coalesce((sum(weight) OVER (PARTITION BY term) - weight) / nullif(others, 0), 0) AS margin
    FROM (
        SELECT risk_level, term, sum(weight) AS weight FROM tfidf_weights JOIN risk_levels USING (row_id) GROUP BY ALL
    )
    JOIN (
        SELECT risk_level, count(*) AS size, (SELECT count(*) FROM posts) - count(*) AS others
        FROM risk_levels GROUP BY risk_level
    ) USING (risk_level)
)
QUALIFY rank <= 25
