-- uses: accepted_with_matches
WITH named AS (
    SELECT source, sheet_kind, fields, stored_fields,
           unnest(list_distinct(list_concat(map_keys(fields), map_keys(stored_fields)))) AS field_name
    FROM accepted_with_matches
    WHERE stored_hash IS NOT NULL
)
SELECT source, sheet_kind, field_name,
       count(*) FILTER (stored_fields[field_name] IS NULL) AS filled_count,
       count(*) FILTER (fields[field_name] IS NULL) AS cleared_count,
       count(*) FILTER (fields[field_name] <> stored_fields[field_name]) AS changed_count
FROM named
WHERE fields[field_name] IS DISTINCT FROM stored_fields[field_name]
GROUP BY ALL
