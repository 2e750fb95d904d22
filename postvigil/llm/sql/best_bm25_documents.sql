-- Each benchmark item's fifty best documents, by scoring every document that shares a term with it.
WITH terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS term
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS own_terms,
        count(*) OVER (PARTITION BY term) AS holders,
        count(DISTINCT id) OVER () AS all_documents, sum(count(*)) OVER () AS all_terms
    FROM terms
    WHERE NOT is_item
    GROUP BY id, term
), scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * all_documents + 2) / (2 * holders + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * own_terms * all_documents // all_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE is_item) JOIN postings USING (term)
    GROUP BY item_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
