WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY subreddit) AS size
    FROM (SELECT DISTINCT subreddit, author FROM posts WHERE author NOT IN ('[deleted]', 'unknown'))
)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, a.size AS authors_a, b.size AS authors_b,
    count(*) AS shared_authors, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.size, b.size
