-- Every accepted row beside each main row that it matches, if any.
-- uses: accepted_rows, main_with_fields
SELECT s.*, m.row_hash AS stored_hash, m.raw_payload AS stored_payload, m.fields AS stored_fields
FROM accepted_rows s
LEFT JOIN main_with_fields m
  ON m.source = s.source AND m.sheet_kind = s.sheet_kind
 AND m.order_name = s.order_name AND m.lineitem_id = s.lineitem_id
 AND (s.sheet_kind NOT IN ('cancel', 'expired') OR m.updated_at = s.updated_at)
 AND (s.sheet_kind <> 'cancel' OR m.source_row_number = s.source_row_number)
