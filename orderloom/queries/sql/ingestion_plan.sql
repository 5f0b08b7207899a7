-- uses: decided_units
SELECT source, source_file_id, sheet_kind, source_yyyymm, decision,
       decision IN ('initial', 'modified') AS in_delta, found AS in_full
FROM decided_units
