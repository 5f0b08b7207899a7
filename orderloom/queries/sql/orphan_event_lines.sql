WITH ordered AS (SELECT source, order_name, lineitem_id FROM main_rows WHERE sheet_kind = 'order'),
orphans AS (
    SELECT source, sheet_kind, order_name, lineitem_id, count(*) AS row_count, min(source_yyyymm) AS first_month
    FROM main_rows ANTI JOIN ordered USING (source, order_name, lineitem_id)
    WHERE sheet_kind IN ('shipping', 'cancel', 'expired')
    GROUP BY ALL
)
SELECT *, EXISTS (SELECT 1 FROM ordered
                  WHERE ordered.source = orphans.source AND ordered.order_name = orphans.order_name) AS order_known
FROM orphans
