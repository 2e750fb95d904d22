SELECT DISTINCT
    fetch_id,
    id AS post_id,
    to_timestamp(floor(coalesce(created_utc, epoch_us(fetched_at) / 1e6))) AS "timestamp",
    coalesce(title, 'unknown') AS title,
    coalesce(selftext, '') AS content,
    coalesce(score, 0) AS likes,
    coalesce(num_comments, 0) AS comments,
    subreddit,
    coalesce(nullif(author, ''), '[deleted]') AS author,
    coalesce(permalink, '') AS permalink,
    coalesce(url, '') AS url
FROM submissions
