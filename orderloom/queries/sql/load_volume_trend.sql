-- uses: main_counts_by_month
WITH months AS (
    SELECT *, 12 * try_cast(source_yyyymm[1:4] AS INT) + try_cast(source_yyyymm[5:6] AS INT) AS x
    FROM main_counts_by_month
    WHERE regexp_full_match(source_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') AND source_yyyymm >= '000101'
),
fitted AS (
    SELECT *, regr_slope(row_count, x) OVER series AS slope,
           regr_intercept(row_count, x) OVER series + x * regr_slope(row_count, x) OVER series AS y
    FROM months
    WINDOW series AS (PARTITION BY source, sheet_kind)
    QUALIFY count(*) OVER series >= 3
)
SELECT source, sheet_kind, source_yyyymm, row_count,
       if(abs(y) < 1e-6, 0, y) AS expected_rows,
       if(abs(row_count - y) < 1e-6, 0, row_count - y) AS residual,
       if(abs(slope) < 1e-6, 0, slope) AS monthly_growth
FROM fitted
