-- uses: decided_units
SELECT source,
       count(*) FILTER (decision = 'skip') AS current_units,
       count(*) FILTER (decision IN ('initial', 'modified')) AS pending_units,
       count(*) FILTER (decision = 'missing') AS missing_units,
       max(floor((epoch_us(TIMESTAMP '2026-07-01 22:00:00') - epoch_us(drive_modified_time)) / 1e6)::BIGINT)
           FILTER (decision IN ('initial', 'modified')) AS oldest_pending_seconds,
       max(floor((epoch_us(last_ingested_at) - epoch_us(stored_modified_time)) / 1e6)::BIGINT)
           FILTER (decision = 'skip') AS max_lag_seconds
FROM decided_units
GROUP BY source
