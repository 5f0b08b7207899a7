-- How often each key, as text, occurs in each staged unit.
-- uses: staged_typed
SELECT source, source_file_id, sheet_kind, order_name, lineitem_id, updated_at_text,
       key_row_number AS source_row_number, count(*) AS row_count
FROM staged_typed
GROUP BY ALL
