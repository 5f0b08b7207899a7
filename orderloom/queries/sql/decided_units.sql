-- Every expected unit with its stored state and the decision that follows.
-- uses: expected_units, unit_states
SELECT unit.*, stored.drive_modified_time AS stored_modified_time, stored.status AS stored_status,
       stored.last_ingested_at,
       CASE WHEN NOT found THEN 'missing'
            WHEN stored.status IS NULL THEN 'initial'
            WHEN stored.status <> 'success' OR stored.drive_modified_time IS NULL
                 OR unit.drive_modified_time > stored.drive_modified_time THEN 'modified'
            ELSE 'skip' END AS decision
FROM expected_units unit
LEFT JOIN unit_states stored USING (source, source_file_id, sheet_kind)
