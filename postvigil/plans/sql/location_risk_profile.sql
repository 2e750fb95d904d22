-- uses: heat_points, rated_posts
SELECT location, latitude, longitude, count(*) AS posts,
    count(*) FILTER (risk_level = 'High-Risk') AS high_risk,
    count(*) FILTER (risk_level = 'Moderate Concern') AS moderate_concern,
    count(*) FILTER (risk_level = 'Low Concern') AS low_concern,
    high_risk / count(*) AS high_risk_share, avg(compound) AS mean_compound
FROM (SELECT DISTINCT row_id, location, latitude, longitude FROM heat_points) JOIN rated_posts USING (row_id)
GROUP BY location, latitude, longitude
