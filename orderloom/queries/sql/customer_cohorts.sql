-- uses: order_lines_typed
WITH bought AS (
    SELECT source, customer_id, make_timestamp(epoch_us(created_at)) AS bought_at,
           min(bought_at) OVER (PARTITION BY source, customer_id) AS first_at
    FROM order_lines_typed
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
),
placed AS (
    SELECT *, strftime(first_at, '%Y%m') AS cohort_month, date_diff('month', first_at, bought_at)::INT AS months_since,
           count(DISTINCT customer_id) OVER (PARTITION BY source, cohort_month) AS cohort_size
    FROM bought
)
SELECT source, cohort_month, months_since, count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM placed
GROUP BY source, cohort_month, months_since, cohort_size
