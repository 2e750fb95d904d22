-- Each document's tokens, and their log10 probability by the smoothed counts of the training documents.
WITH checked AS (
    -- CRC-32, bit by bit; 3988292384 is its polynomial.
    SELECT row_number() OVER () AS row_no, doc_id, text, xor(4294967295, list_reduce(
        flatten([[ascii(digit)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295
    )) AS crc
    FROM documents
), tokens AS (
    SELECT row_no, doc_id, coalesce(crc % 10 = 0, false) AS held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), ' end ')) AS token
    FROM checked
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 0.1::DOUBLE) / (train_tokens + 0.1::DOUBLE * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
