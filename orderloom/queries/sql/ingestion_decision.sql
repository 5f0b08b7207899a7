-- uses: decided_units
SELECT source, source_file_id, sheet_kind, drive_modified_time, stored_modified_time, stored_status, decision
FROM decided_units
WHERE found
