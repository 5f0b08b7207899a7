-- uses: accepted_rows
SELECT source, source_file_id, sheet_kind, source_row_number, order_name, lineitem_id, updated_at_text,
       if(updated_at IS NULL, 'unparsed_time', 'same_instant') AS problem
FROM accepted_rows
WHERE sheet_kind IN ('cancel', 'expired')
QUALIFY updated_at IS NULL OR (sheet_kind = 'expired' AND count(*) OVER (
    PARTITION BY source, source_file_id, sheet_kind, order_name, lineitem_id, updated_at) > 1)
