SELECT source, sheet_kind, status, count(*) AS file_sheet_count,
       coalesce(sum(row_count), 0)::BIGINT AS manifest_row_count,
       max(last_ingested_at) AS latest_ingested_at
FROM load_manifest
GROUP BY ALL
