-- The staged rows with their typed columns and the parts of their kind's key.
-- uses: staged_with_fields
SELECT *, times[1] AS created_at, times[2] AS updated_at, times[3] AS cancelled_at,
       if(sheet_kind IN ('cancel', 'expired'), fields['updated_at'], NULL) AS updated_at_text,
       if(sheet_kind IN ('cancel', 'expired'), times[2], NULL) AS key_updated_at,
       if(sheet_kind = 'cancel', source_row_number, NULL) AS key_row_number,
       order_name IS NOT NULL AND lineitem_id IS NOT NULL
           AND (sheet_kind NOT IN ('cancel', 'expired') OR times[2] IS NOT NULL) AS can_match
FROM (
    SELECT *, fields['order_name'] AS order_name, fields['lineitem_id'] AS lineitem_id,
           fields['lineitem_sku'] AS lineitem_sku, fields['shipping_lines_ids'] AS shipping_lines_ids,
           [CASE WHEN regexp_full_match(written, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
                 THEN timezone('UTC', try_strptime(written, '%Y-%m-%d %H:%M:%S')) END
            FOR written IN [fields['created_at'], fields['updated_at'], fields['cancelled_at']]] AS times
    FROM staged_with_fields
)
