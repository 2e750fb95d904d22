-- uses: latest_fetches
SELECT id, min(first_seen_at) AS first_seen_at, max(last_seen_at) AS last_seen_at,
    string_agg(term, ', ' ORDER BY ord) AS terms, bool_or(in_latest) AS still_high_risk
FROM (
    SELECT id, term, ord, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
        bool_or(fetch_id IN (SELECT fetch_id FROM latest_fetches)) AS in_latest
    FROM fetches JOIN watch_terms ON list_name = 'high' AND contains(lowered, term)
    GROUP BY id, term, ord
)
GROUP BY id
