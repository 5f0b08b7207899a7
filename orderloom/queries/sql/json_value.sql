-- uses: staged_with_fields
SELECT source, source_file_id, sheet_kind, source_row_number,
       unnest(map_keys(fields)) AS field_name, unnest(map_values(fields)) AS field_value
FROM staged_with_fields
