-- uses: point_details
SELECT utc::DATE AS day, location, latitude, longitude, count(*) AS mentions, round(sum(weight), 2) AS heat_weight
FROM point_details
GROUP BY ALL
