SELECT source, sheet_kind, source_file_id, source_file_name, source_yyyymm,
       count(*) AS staging_row_count,
       min(source_row_number) AS min_source_row_number, max(source_row_number) AS max_source_row_number
FROM staging_rows
GROUP BY ALL
