-- uses: staged_typed
SELECT source, source_file_id, sheet_kind, source_row_number AS row_number, order_name, lineitem_id,
       key_updated_at, key_row_number, can_match
FROM staged_typed
