-- uses: rows_of_all_tables
WITH owned AS (
    SELECT file_id AS source_file_id, list(source) AS owners
    FROM (SELECT file_id, source FROM drive_files UNION SELECT file_id, source FROM workbook_exports)
    GROUP BY ALL
)
SELECT table_role, source, source_file_id, sheet_kind, list_min(owners) AS owner_source, count(*) AS row_count
FROM rows_of_all_tables JOIN owned USING (source_file_id)
WHERE NOT list_contains(owners, source)
GROUP BY ALL
