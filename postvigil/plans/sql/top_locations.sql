-- uses: ranked_locations
SELECT * FROM ranked_locations WHERE rank <= 5
