-- uses: point_details
SELECT coalesce(p.country, '(all)') AS country, coalesce(p.region, '(all)') AS region,
    count(*) AS mentions, round(sum(weight), 2) AS heat_weight,
    count(DISTINCT row_id) AS posts, count(DISTINCT row_id) FILTER (is_high_risk) AS high_risk_posts
FROM point_details p
GROUP BY ROLLUP (p.country, p.region)
HAVING count(*) > 0
