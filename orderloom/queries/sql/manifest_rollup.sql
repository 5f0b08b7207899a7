SELECT source, source_file_id, sheet_kind, max(source_file_name) AS source_file_name,
       max(source_yyyymm) AS source_yyyymm, max(drive_modified_time) AS drive_modified_time,
       count(*) AS row_count
FROM staging_rows
GROUP BY source, source_file_id, sheet_kind
