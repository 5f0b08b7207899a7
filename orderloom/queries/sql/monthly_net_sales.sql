-- uses: lines_with_events
SELECT source, currency, coalesce(l.order_month, 'all') AS order_month,
       count(*) AS line_count, count(DISTINCT order_name) AS order_count,
       count(*) FILTER (line_state = 'cancelled') AS cancelled_lines,
       count(*) FILTER (line_state = 'expired') AS expired_lines,
       sum(coalesce(net_amount, 0))::DECIMAL(32, 2) AS ordered_amount,
       sum(if(line_state IN ('cancelled', 'expired'), 0, coalesce(net_amount, 0)))::DECIMAL(32, 2) AS kept_amount,
       cancelled_lines / line_count AS cancel_rate
FROM lines_with_events l
WHERE created_at IS NOT NULL
GROUP BY source, currency, ROLLUP (l.order_month)
