-- uses: unit_states
SELECT source, sheet_kind, status, count(*) AS unit_count,
       coalesce(sum(row_count), 0)::BIGINT AS manifest_row_count, max(updated_manifest_at) AS latest_update
FROM unit_states
GROUP BY ALL
