SELECT strftime(make_timestamp(epoch_us(created_at)), '%Y%m') AS created_month, count(*) AS row_count,
       count(DISTINCT source) AS source_count, min(source_yyyymm) AS first_month, max(source_yyyymm) AS last_month
FROM main_rows
GROUP BY ALL
