-- uses: staged_key_counts
SELECT * FROM staged_key_counts WHERE row_count > 1
