-- uses: heat_points
SELECT count(*) AS points, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM heat_points
HAVING count(*) > 0
