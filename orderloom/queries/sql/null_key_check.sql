-- uses: staged_key_counts
SELECT * FROM staged_key_counts
WHERE coalesce(order_name, '') = '' OR coalesce(lineitem_id, '') = ''
   OR (sheet_kind IN ('cancel', 'expired') AND coalesce(updated_at_text, '') = '')
