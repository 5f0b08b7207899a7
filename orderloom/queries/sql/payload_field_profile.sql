-- uses: main_field_values
SELECT source, sheet_kind, field_name, count(*) AS present_rows, count(*) - count(field_value) AS null_rows,
       count(DISTINCT field_value) AS distinct_values, max(length(field_value))::INT AS max_length,
       min(source_yyyymm) AS first_month, max(source_yyyymm) AS last_month
FROM main_field_values
GROUP BY ALL
