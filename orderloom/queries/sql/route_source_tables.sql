-- uses: rows_of_all_tables
SELECT table_role, source, sheet_kind, count(*) AS row_count, count(DISTINCT source_file_id) AS file_count,
       min(source_yyyymm) AS first_month, max(source_yyyymm) AS last_month
FROM rows_of_all_tables
GROUP BY ALL
