-- uses: lines_with_events
SELECT source, order_month,
       row_number() OVER (PARTITION BY source, order_month ORDER BY sum(quantity) DESC, lineitem_sku)::INT AS sku_rank,
       lineitem_sku, sum(quantity)::BIGINT AS units_sold, count(DISTINCT order_name) AS order_count
FROM lines_with_events
WHERE lineitem_sku IS NOT NULL AND quantity IS NOT NULL AND created_at IS NOT NULL
  AND line_state IN ('shipped', 'open')
GROUP BY source, order_month, lineitem_sku
QUALIFY sku_rank <= 10
