-- How often each post has each term.
-- uses: post_texts
SELECT row_id, "timestamp", week, term, count(*)::INT AS tf
FROM (SELECT row_id, "timestamp", week, unnest(regexp_extract_all(lowered, '[\pL\pN_]{2,}')) AS term FROM post_texts)
WHERE term NOT IN (SELECT word FROM stop_words WHERE list_name = 'weighting')
GROUP BY ALL
