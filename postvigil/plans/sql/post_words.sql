-- Every word of every post, as written.
-- uses: post_texts
SELECT row_id, (generate_subscripts(words, 1) - 1)::INT AS pos, unnest(words) AS word
FROM (SELECT row_id, regexp_extract_all(text, '[\pL\pN_]+') AS words FROM post_texts)
