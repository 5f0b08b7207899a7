-- The newest manifest row of every unit.
SELECT source, source_file_id, sheet_kind, drive_modified_time, status, last_ingested_at, row_count,
       error_message, updated_manifest_at
FROM load_manifest
QUALIFY row_number() OVER (
    PARTITION BY source, source_file_id, sheet_kind
    ORDER BY updated_manifest_at DESC, status = 'success', drive_modified_time NULLS FIRST, status,
             last_ingested_at NULLS FIRST, row_count NULLS FIRST, error_message NULLS FIRST) = 1
