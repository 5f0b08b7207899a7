-- uses: lines_with_events
SELECT source, order_name, lineitem_id, created_at, shipped_at, cancelled_at, expired_at, line_state
FROM lines_with_events
