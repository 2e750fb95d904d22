-- The cleaning steps, one after the other, for archive rows and for fetches.
-- uses: post_texts, post_records
SELECT source, source_id, cleaned_text, coalesce(array_to_string(kept, ' '), '') AS cleaned_content
FROM (
    SELECT *,
        regexp_replace(text, '(http|www)[^\t-\r\x{85}\pZ]+', '', 'g') AS without_links,
        regexp_replace(without_links, '[^\x00-\x7F]', '', 'g') AS only_ascii,
        regexp_replace(only_ascii, '[^A-Za-z_\t-\r ]', '', 'g') AS only_letters,
        trim(regexp_replace(only_letters, '[\t-\r ]+', ' ', 'g')) AS cleaned_text,
        flatten([
            if(lower(w) IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [w[:3], w[4:]], [w])
            FOR w IN string_split(cleaned_text, ' ')
        ]) AS words,
        [w FOR w IN words IF NOT list_contains(stop, lower(w))] AS kept
    FROM (
        SELECT *, (SELECT coalesce(list(word), []) FROM stop_words WHERE list_name = 'cleaning') AS stop
        FROM (
            SELECT 'archive' AS source, row_id AS source_id, text FROM post_texts
            UNION ALL SELECT 'fetch', fetch_id, title || ' ' || content FROM post_records
        )
    )
)
