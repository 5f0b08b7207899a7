-- uses: staged_typed
WITH typed_keys AS (
    SELECT source, source_file_id, sheet_kind, count(*) AS copies,
           NOT bool_and(can_match AND order_name <> '' AND lineitem_id <> '') AS blank
    FROM staged_typed
    GROUP BY source, source_file_id, sheet_kind, order_name, lineitem_id, key_updated_at, key_row_number
)
SELECT source, source_file_id, sheet_kind, sum(copies)::BIGINT AS row_count,
       count(*) FILTER (blank) + count(*) FILTER (copies > 1) AS issue_count, issue_count = 0 AS accepted
FROM typed_keys
GROUP BY source, source_file_id, sheet_kind
