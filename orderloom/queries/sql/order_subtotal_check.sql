-- uses: order_lines_typed
SELECT source, order_name, count(*) AS line_count, sum(net_amount)::DECIMAL(32, 2) AS line_total,
       max(subtotal) AS stated_subtotal,
       CASE WHEN least(count(net_amount), count(subtotal)) < count(*) THEN 'unreadable'
            WHEN count(DISTINCT subtotal) > 1 THEN 'conflicting'
            WHEN line_total <> stated_subtotal THEN 'mismatch' END AS problem
FROM order_lines_typed
GROUP BY source, order_name
HAVING problem IS NOT NULL
