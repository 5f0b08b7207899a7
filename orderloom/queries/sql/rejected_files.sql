-- uses: target_files
WITH ignored AS (
    SELECT DISTINCT file_id, source, file_name,
           CASE WHEN trashed THEN 'trashed'
                WHEN NOT regexp_full_match(file_name, 'monthly_order_\p{Nd}{6}') THEN 'name'
                ELSE 'mime_type' END AS reason,
           list_filter(regexp_extract_all(file_name, '[0-9]+'), lambda run: length(run) = 6)[1] AS month_hint
    FROM drive_files
    WHERE file_id NOT IN (SELECT source_file_id FROM target_files)
)
SELECT *, EXISTS (SELECT 1 FROM target_files t
                  WHERE t.source = ignored.source AND t.source_yyyymm = month_hint) AS month_has_target
FROM ignored
