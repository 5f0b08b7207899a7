SELECT 'main' AS table_role, source, source_file_id, sheet_kind, source_yyyymm FROM main_rows
UNION ALL SELECT 'staging', source, source_file_id, sheet_kind, source_yyyymm FROM staging_rows
UNION ALL SELECT 'manifest', source, source_file_id, sheet_kind, source_yyyymm FROM load_manifest
