SELECT unnest(['csv', 'json']) AS file_format, * REPLACE (
    to_timestamp(floor(epoch_us("timestamp") / 1e6)) AS "timestamp",
    coalesce(title, '') AS title, coalesce(content, '') AS content,
    coalesce(permalink, '') AS permalink, coalesce(url, '') AS url
)
FROM posts
