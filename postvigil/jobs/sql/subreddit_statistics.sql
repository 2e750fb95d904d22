-- uses: keyword_hits
WITH names AS (
    SELECT lower(subreddit) AS community, arg_min(subreddit, ord) AS name FROM requested_subreddits GROUP BY 1
), best AS (
    SELECT community, string_agg(term || '(' || holders || ')', ', ' ORDER BY place) AS top_keywords
    FROM (
        SELECT lower(subreddit) AS community, term, count(*) AS holders,
            row_number() OVER (PARTITION BY lower(subreddit) ORDER BY count(*) DESC, min(fetch_id), ord) AS place
        FROM keyword_hits GROUP BY lower(subreddit), term, ord
    )
    WHERE place <= 5
    GROUP BY community
)
SELECT name AS subreddit, count(id) AS total_posts_found, count(*) FILTER (is_relevant) AS relevant_posts,
    coalesce(sum(score) FILTER (is_relevant), 0)::BIGINT AS total_likes,
    coalesce(sum(num_comments) FILTER (is_relevant), 0)::BIGINT AS total_comments,
    (total_likes + total_comments) / greatest(total_posts_found, 1) AS engagement_rate,
    relevant_posts / greatest(total_posts_found, 1) * 100 AS relevance_rate,
    coalesce(best.top_keywords, '') AS top_keywords
FROM names LEFT JOIN best USING (community) LEFT JOIN latest_fetches f ON lower(f.subreddit) = community
GROUP BY name, best.top_keywords
