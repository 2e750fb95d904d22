-- uses: point_details
WITH RECURSIVE places AS (
    SELECT location, direction, count(*) AS mentions FROM point_details WHERE is_high_risk GROUP BY ALL
), near AS (
    SELECT a.location, b.location AS other, b.mentions
    FROM places a JOIN places b ON 2 * 6371 * asin(least(list_distance(a.direction, b.direction) / 2, 1)) <= 50
), cores AS (
    SELECT location FROM near GROUP BY location
    HAVING sum(mentions) >= greatest(5, (SELECT sum(mentions) FROM places) / 500)
), reach AS (
    SELECT location, location AS origin FROM cores
    UNION
    SELECT other, origin FROM reach JOIN near USING (location) WHERE location IN (FROM cores)
)
SELECT location, mentions, location IN (FROM cores) AS core, min(origin) AS cluster
FROM places LEFT JOIN reach USING (location)
GROUP BY location, mentions
