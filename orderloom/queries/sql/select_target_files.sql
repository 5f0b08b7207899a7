-- uses: target_files
SELECT *, row_number() OVER (PARTITION BY source ORDER BY source_yyyymm, source_file_id) AS load_rank
FROM target_files
