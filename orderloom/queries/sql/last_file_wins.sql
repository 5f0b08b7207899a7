-- uses: accepted_rows
SELECT source, sheet_kind, order_name, lineitem_id, key_updated_at, key_row_number,
       count(DISTINCT source_file_id) OVER rivals AS file_count,
       source_file_id AS winner_file_id, source_yyyymm AS winner_yyyymm, row_hash AS winner_hash,
       coalesce(max(drive_modified_time) OVER rivals > drive_modified_time, false) AS newer_file_lost
FROM accepted_rows
WHERE can_match
WINDOW rivals AS (PARTITION BY source, sheet_kind, order_name, lineitem_id, key_updated_at, key_row_number)
QUALIFY file_count > 1
    AND row_number() OVER (rivals ORDER BY source_yyyymm DESC, source_file_id DESC, source_row_number DESC) = 1
