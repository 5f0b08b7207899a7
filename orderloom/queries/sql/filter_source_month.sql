-- uses: target_files
SELECT * FROM target_files WHERE source_yyyymm BETWEEN '202501' AND '202605'
