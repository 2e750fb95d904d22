SELECT DISTINCT *
FROM (
    SELECT fetch_id,
        unnest([
            if(created_utc IS NULL, 'no_created_utc', NULL),
            if(title IS NULL, 'no_title', NULL),
            if(selftext IS NULL, 'no_selftext', NULL),
            if(score IS NULL, 'no_score', NULL),
            if(permalink IS NULL OR url IS NULL, 'no_link', NULL),
            if(num_comments IS NULL OR num_comments < 0, 'bad_num_comments', NULL),
            if(created_utc > epoch_us(fetched_at) / 1e6, 'created_after_fetch', NULL)
        ]) AS fault,
        id, subreddit
    FROM submissions
)
WHERE fault IS NOT NULL
