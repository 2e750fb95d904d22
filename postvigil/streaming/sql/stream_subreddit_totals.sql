-- uses: latest_fetches
SELECT lower(subreddit) AS subreddit, count(*) AS total_posts_found, count(*) FILTER (is_relevant) AS relevant_posts,
    coalesce(sum(score) FILTER (is_relevant), 0)::BIGINT AS total_likes,
    coalesce(sum(num_comments) FILTER (is_relevant), 0)::BIGINT AS total_comments,
    (total_likes + total_comments) / total_posts_found AS engagement_rate,
    relevant_posts / total_posts_found * 100 AS relevance_rate
FROM latest_fetches
GROUP BY 1
