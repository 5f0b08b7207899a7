-- One row per member of every main row's payload.
-- uses: main_with_fields
SELECT source, sheet_kind, source_yyyymm,
       unnest(map_keys(fields)) AS field_name, unnest(map_values(fields)) AS field_value
FROM main_with_fields
