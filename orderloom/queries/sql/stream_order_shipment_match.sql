-- uses: staged_typed
WITH shipments AS (
    SELECT source, order_name, lineitem_id, fields['lineitem_last_successful_fulfillment_date'] AS written,
           timezone('UTC', try_strptime(written, '%Y-%m-%d %H:%M:%S')) AS shipped_at
    FROM staged_typed
    WHERE sheet_kind = 'shipping' AND regexp_full_match(written, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
)
SELECT DISTINCT source, order_name, lineitem_id, created_at, shipped_at,
       (epoch_us(shipped_at) - epoch_us(created_at)) // 1000000 AS lead_seconds
FROM staged_typed JOIN shipments USING (source, order_name, lineitem_id)
WHERE sheet_kind = 'order' AND lead_seconds BETWEEN 0 AND 30 * 86400
