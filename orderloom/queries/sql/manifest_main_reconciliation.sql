-- uses: unit_states, rows_per_unit
SELECT source, source_file_id, sheet_kind, status, row_count AS manifest_rows,
       coalesce(stored_rows, 0) AS main_row_count,
       main_row_count - coalesce(row_count, 0) AS difference,
       CASE WHEN status IS NULL THEN 'unrecorded' WHEN status <> 'success' THEN 'failed'
            ELSE ['short', 'match', 'surplus'][sign(difference) + 2] END AS verdict
FROM unit_states
FULL JOIN rows_per_unit USING (source, source_file_id, sheet_kind)
