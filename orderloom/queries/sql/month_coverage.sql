-- uses: target_files, unit_states
WITH files AS (
    SELECT source, source_file_id, try_strptime(source_yyyymm || '01', '%Y%m%d') AS first_day
    FROM target_files
    WHERE regexp_full_match(source_yyyymm, '[0-9]{4}(0[1-9]|1[0-2])') AND source_yyyymm >= '000101'
),
calendar AS (
    SELECT source, unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM files GROUP BY source
)
SELECT source, strftime(first_day, '%Y%m') AS source_yyyymm, count(DISTINCT source_file_id) AS file_count,
       CASE file_count WHEN 0 THEN 'missing' WHEN 1 THEN 'single' ELSE 'multiple' END AS coverage,
       count(DISTINCT sheet_kind) FILTER (status = 'success') AS loaded_kinds
FROM calendar
LEFT JOIN files USING (source, first_day)
LEFT JOIN unit_states USING (source, source_file_id)
GROUP BY source, first_day
