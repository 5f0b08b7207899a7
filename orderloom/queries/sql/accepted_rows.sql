-- The typed rows of the units without a key issue.
-- uses: staged_typed, key_issue_report
SELECT * FROM staged_typed ANTI JOIN key_issue_report USING (source, source_file_id, sheet_kind)
