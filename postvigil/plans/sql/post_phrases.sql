-- Every occurrence of two or three consecutive words in a post's cleaned text.
-- uses: clean_post_text
SELECT row_id, size, array_to_string(words[start : start + size - 1], ' ') AS phrase
FROM (
    SELECT *, unnest(range(1, len(words) - size + 2)) AS start
    FROM (SELECT *, string_split(lower(cleaned_content), ' ') AS words, unnest([2, 3]) AS size FROM clean_post_text)
)
