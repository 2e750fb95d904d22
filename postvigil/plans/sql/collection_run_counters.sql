-- uses: latest_fetches
SELECT (SELECT count(*) FROM submissions) AS records, (SELECT count(*) FROM fetches) AS fetches, count(*) AS posts,
    count(*) FILTER (is_requested) AS requested_posts,
    count(*) FILTER (is_requested AND is_relevant) AS collected_posts
FROM latest_fetches
