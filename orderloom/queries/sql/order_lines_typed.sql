-- uses: main_with_fields
WITH last_rows AS (
    SELECT *,
           [if(regexp_full_match(written, '-?[0-9]{1,12}(\.[0-9]{1,2})?'), written, NULL)::DECIMAL(14, 2)
            FOR written IN [fields['lineitem_price'], fields['lineitem_discount_allocations_total_amount'],
                            fields['subtotal']]] AS amounts,
           [if(regexp_full_match(written, '-?[0-9]{1,6}'), written, NULL)::INT
            FOR written IN [fields['lineitem_quantity'], fields['customer_orders_count']]] AS counts
    FROM main_with_fields
    WHERE sheet_kind = 'order' AND order_name IS NOT NULL AND lineitem_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source, order_name, lineitem_id
        ORDER BY source_yyyymm DESC, source_file_id DESC, source_row_number DESC, ingested_at DESC,
                 raw_payload DESC NULLS LAST, created_at DESC NULLS LAST, lineitem_sku DESC NULLS LAST) = 1
)
SELECT source, order_name, lineitem_id, created_at, lineitem_sku,
       fields['customer_id'] AS customer_id, fields['currency'] AS currency,
       fields['payment_gateway_name'] AS gateway, fields['lineitem_product_type'] AS product_type,
       fields['shipping_lines_codes'] AS shipping_code,
       amounts[1] AS price, amounts[2] AS discount, amounts[3] AS subtotal,
       counts[1] AS quantity, counts[2] AS orders_count,
       (price::DECIMAL(22, 2) * quantity - coalesce(discount, 0))::DECIMAL(22, 2) AS net_amount
FROM last_rows
