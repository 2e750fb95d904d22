-- uses: risk_levels
SELECT sentiment,
    count(*) FILTER (risk_level = 'High-Risk') AS high_risk,
    count(*) FILTER (risk_level = 'Low Concern') AS low_concern,
    count(*) FILTER (risk_level = 'Moderate Concern') AS moderate_concern
FROM risk_levels
GROUP BY ALL
