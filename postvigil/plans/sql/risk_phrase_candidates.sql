-- uses: post_phrases, review_labels
SELECT row_number() OVER (ORDER BY odds DESC, flagged_posts DESC, phrase)::INT AS rank, *
FROM (
    SELECT phrase,
        count(DISTINCT row_id) FILTER (label = 'High-Risk') AS flagged_posts,
        count(DISTINCT row_id) FILTER (label <> 'High-Risk') AS other_posts,
        (flagged_posts + 1) / (other_posts + 1) AS odds
    FROM post_phrases JOIN review_labels USING (row_id) JOIN post_texts USING (row_id)
    WHERE NOT is_high_risk
    GROUP BY phrase
    HAVING flagged_posts >= 2
)
QUALIFY rank <= 200
