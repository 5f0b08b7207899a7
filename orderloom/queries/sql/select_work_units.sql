-- uses: decided_units
SELECT source, source_file_id, sheet_kind, source_file_name, source_yyyymm, drive_modified_time, decision
FROM decided_units
WHERE decision IN ('initial', 'modified')
  AND source_file_id NOT IN (SELECT source_file_id FROM fetch_failures WHERE stage = 'inspect')
