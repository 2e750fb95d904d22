-- uses: post_texts
WITH members AS (
    SELECT author, week AS cohort_week, is_high_risk AS began_high_risk
    FROM post_texts
    WHERE author NOT IN ('[deleted]', 'unknown')
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY utc, row_id) = 1
)
SELECT cohort_week, began_high_risk, ((week - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT author) AS active_authors, active_authors / size AS retention
FROM (SELECT *, count(*) OVER (PARTITION BY cohort_week, began_high_risk) AS size FROM members)
JOIN post_texts USING (author)
GROUP BY cohort_week, began_high_risk, week, size
