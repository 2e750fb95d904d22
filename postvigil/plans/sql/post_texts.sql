-- Each post with its whole text. Two letters need help, because lower() here maps one character to one.
SELECT *, EXISTS (FROM watch_terms WHERE list_name = 'high' AND contains(lowered, term)) AS is_high_risk
FROM (
    SELECT *,
        coalesce(title, '') || ' ' || coalesce(content, '') AS text,
        lower(regexp_replace(
            replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ([.:''’]*([^.:''’\p{Lu}\p{Ll}]|$))', '\1ς\2', 'g'
        )) AS lowered,
        timezone('UTC', "timestamp") AS utc,
        utc::DATE AS day,
        date_trunc('week', utc)::DATE AS week
    FROM posts
)
