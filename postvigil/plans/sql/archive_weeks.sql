-- Every week from the archive's first to its last.
-- uses: post_texts
SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM post_texts
