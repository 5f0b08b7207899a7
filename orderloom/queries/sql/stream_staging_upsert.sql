-- uses: staged_typed
SELECT source, source_file_id, sheet_kind, source_row_number, source_yyyymm, row_hash, raw_payload,
       order_name, lineitem_id, lineitem_sku, created_at, updated_at, cancelled_at, shipping_lines_ids
FROM staged_typed
WHERE can_match AND order_name <> '' AND lineitem_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY source, sheet_kind, order_name, lineitem_id, key_updated_at, key_row_number
    ORDER BY source_yyyymm DESC, source_file_id DESC, source_row_number DESC) = 1
