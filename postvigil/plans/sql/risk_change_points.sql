-- uses: post_texts
SELECT *
FROM (
    SELECT subreddit, change_day,
        count(*) FILTER (day < change_day) AS posts_before,
        count(*) FILTER (day >= change_day) AS posts_after,
        avg(is_high_risk::INT) FILTER (day < change_day) AS share_before,
        avg(is_high_risk::INT) FILTER (day >= change_day) AS share_after,
        abs(share_after - share_before) * sqrt(posts_before * posts_after / count(*)) AS strength
    FROM (SELECT DISTINCT subreddit, day AS change_day FROM post_texts) JOIN post_texts USING (subreddit)
    GROUP BY subreddit, change_day
    HAVING posts_before >= 10 AND posts_after >= 10
)
QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY round(strength, 9) DESC, change_day) = 1
