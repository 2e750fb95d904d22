-- Each fetch once, with its whole text. Two letters need help, because lower() maps one character to one.
SELECT *,
    EXISTS (FROM watch_terms WHERE list_name = 'keyword' AND contains(lowered, term)) AS is_relevant,
    lower(subreddit) IN (SELECT lower(subreddit) FROM requested_subreddits) AS is_requested
FROM (
    SELECT DISTINCT *,
        coalesce(title, '') || ' ' || coalesce(selftext, '') AS text,
        lower(regexp_replace(
            replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ([.:''’]*([^.:''’\p{Lu}\p{Ll}]|$))', '\1ς\2', 'g'
        )) AS lowered
    FROM submissions
)
