-- uses: manifest_rollup, key_issue_report
SELECT source, source_file_id, sheet_kind, unit.row_count, count(issue_type) AS issue_count,
       issue_count = 0 AS accepted,
       CASE WHEN issue_count > 0
            THEN format('primary key validation failed: {} issue rows', issue_count) END AS error_message
FROM manifest_rollup unit
LEFT JOIN key_issue_report USING (source, source_file_id, sheet_kind)
GROUP BY source, source_file_id, sheet_kind, unit.row_count
