-- uses: cleaned_texts
SELECT source_id AS row_id, cleaned_text, cleaned_content FROM cleaned_texts WHERE source = 'archive'
