-- The typed order lines with their month, event times and state.
-- uses: order_lines_typed, main_with_fields
WITH happened AS (
    SELECT source, order_name, lineitem_id, list(DISTINCT sheet_kind) AS kinds,
           min(timezone('UTC', try_strptime(shipped, '%Y-%m-%d %H:%M:%S')))
               FILTER (sheet_kind = 'shipping' AND regexp_full_match(shipped, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?'))
               AS shipped_at,
           min(cancelled_at) FILTER (sheet_kind = 'cancel') AS cancelled_at,
           min(updated_at) FILTER (sheet_kind = 'expired') AS expired_at
    FROM (SELECT *, fields['lineitem_last_successful_fulfillment_date'] AS shipped FROM main_with_fields)
    GROUP BY source, order_name, lineitem_id
)
SELECT *, strftime(make_timestamp(epoch_us(created_at)), '%Y%m') AS order_month,
       CASE WHEN 'cancel' IN kinds THEN 'cancelled' WHEN 'shipping' IN kinds THEN 'shipped'
            WHEN 'expired' IN kinds THEN 'expired' ELSE 'open' END AS line_state
FROM order_lines_typed JOIN happened USING (source, order_name, lineitem_id)
