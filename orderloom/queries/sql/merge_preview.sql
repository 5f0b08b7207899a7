-- uses: accepted_with_matches
WITH effects AS (
    SELECT source, source_file_id, sheet_kind, source_row_number,
           CASE WHEN NOT bool_and(can_match) THEN 'unkeyed'
                WHEN count(stored_hash) = 0 THEN 'new'
                WHEN bool_and(stored_hash = row_hash) THEN 'unchanged'
                WHEN bool_or(stored_hash <> row_hash AND stored_payload IS DISTINCT FROM raw_payload) THEN 'content'
                ELSE 'lineage' END AS effect
    FROM accepted_with_matches
    GROUP BY source, source_file_id, sheet_kind, source_row_number
)
SELECT source, source_file_id, sheet_kind,
       count(*) FILTER (effect = 'unkeyed') AS unkeyed_rows, count(*) FILTER (effect = 'new') AS new_rows,
       count(*) FILTER (effect = 'unchanged') AS unchanged_rows,
       count(*) FILTER (effect = 'content') AS content_rows, count(*) FILTER (effect = 'lineage') AS lineage_rows
FROM effects
GROUP BY ALL
