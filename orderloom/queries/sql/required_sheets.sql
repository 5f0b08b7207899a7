-- uses: expected_units
SELECT source, source_file_id,
       coalesce(list(sheet_kind ORDER BY sheet_kind) FILTER (found), []) AS found_kinds,
       coalesce(list(sheet_kind ORDER BY sheet_kind) FILTER (NOT found), []) AS missing_kinds
FROM expected_units
GROUP BY ALL
