WITH orders AS (
    SELECT *, strftime(make_timestamp(epoch_us(created_at)), '%Y%m') AS created_month
    FROM main_rows WHERE sheet_kind = 'order'
)
SELECT source, source_yyyymm, created_month,
       CASE WHEN regexp_full_match(source_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') AND source_yyyymm >= '000101'
            THEN date_diff('month', try_strptime(created_month || '01', '%Y%m%d'),
                           try_strptime(source_yyyymm || '01', '%Y%m%d'))::INT END AS months_late,
       count(*) AS row_count, count(DISTINCT order_name) AS order_count
FROM orders
WHERE created_month IS NULL OR created_month <> source_yyyymm
GROUP BY ALL
