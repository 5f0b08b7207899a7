-- uses: select_work_units
SELECT DISTINCT source, source_file_id, source_yyyymm,
       dense_rank() OVER (PARTITION BY source ORDER BY source_yyyymm, source_file_id) AS load_rank
FROM select_work_units
