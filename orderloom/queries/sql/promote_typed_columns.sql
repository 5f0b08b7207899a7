-- uses: staged_typed
SELECT source, source_file_id, sheet_kind, source_row_number, order_name, lineitem_id, lineitem_sku,
       created_at, updated_at, cancelled_at, shipping_lines_ids
FROM staged_typed
