SELECT source, sheet_kind, source_yyyymm, source_file_id, source_file_name, row_count, status,
       error_message, last_ingested_at
FROM load_manifest
WHERE status <> 'success'
