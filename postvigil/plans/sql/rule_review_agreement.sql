-- uses: review_labels, risk_levels
SELECT label, risk_level, count(row_id) AS posts,
    count(row_id) / nullif(sum(count(row_id)) OVER (PARTITION BY label), 0) AS share_of_label,
    count(row_id) / nullif(sum(count(row_id)) OVER (PARTITION BY risk_level), 0) AS share_of_level
FROM (
    SELECT label, unnest(levels) AS risk_level
    FROM (SELECT ['High-Risk', 'Moderate Concern', 'Low Concern'] AS levels, unnest(levels) AS label)
)
LEFT JOIN (FROM review_labels JOIN risk_levels USING (row_id)) USING (label, risk_level)
GROUP BY label, risk_level
