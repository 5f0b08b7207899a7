-- uses: target_files, rows_per_unit
SELECT m.source, m.source_file_id, m.sheet_kind,
       CASE WHEN f.file_id IS NULL THEN 'unlisted' WHEN f.source <> m.source THEN 'moved'
            WHEN f.trashed THEN 'trashed' ELSE 'not_target' END AS reason,
       max(m.last_ingested_at) AS last_ingested_at, coalesce(max(stored_rows), 0) AS main_row_count
FROM load_manifest m
LEFT JOIN rows_per_unit USING (source, source_file_id, sheet_kind)
ANTI JOIN target_files USING (source, source_file_id)
ANTI JOIN workbook_exports w ON w.source = m.source AND w.file_id = m.source_file_id
LEFT JOIN drive_files f ON f.file_id = m.source_file_id
GROUP BY ALL
