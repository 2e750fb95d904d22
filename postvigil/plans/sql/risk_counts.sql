-- uses: risk_levels
SELECT risk_level, count(*) AS count, 100 * count(*) / (SELECT count(*) FROM posts) AS percent
FROM risk_levels
GROUP BY risk_level
