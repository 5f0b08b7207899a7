-- uses: null_key_check, duplicate_key_check
SELECT source, source_file_id, sheet_kind, issue_type, order_name, lineitem_id, updated_at_text,
       source_row_number, row_count
FROM (SELECT *, 'null_key' AS issue_type FROM null_key_check
      UNION ALL SELECT *, 'duplicate_key' FROM duplicate_key_check)
