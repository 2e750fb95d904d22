-- uses: cleaned_records, latest_fetches
SELECT * EXCLUDE (fetch_id) FROM cleaned_records WHERE fetch_id IN (SELECT fetch_id FROM latest_fetches)
