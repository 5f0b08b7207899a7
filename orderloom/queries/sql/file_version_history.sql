-- uses: timed_polls
WITH seen AS (SELECT DISTINCT source, file_id, instant, polled_at FROM timed_polls WHERE instant IS NOT NULL),
judged AS (
    SELECT *, EXISTS (SELECT 1 FROM seen newer
                      WHERE newer.source = seen.source AND newer.file_id = seen.file_id
                        AND newer.instant > seen.instant AND newer.polled_at < seen.polled_at) AS stale
    FROM seen
)
SELECT source, file_id, instant AS modified_time,
       row_number() OVER history AS version_number,
       lag(instant) OVER history AS previous_modified_time,
       min(polled_at) AS first_polled_at, count(*) AS poll_count,
       count(*) FILTER (stale) AS stale_polls
FROM judged
GROUP BY source, file_id, instant
WINDOW history AS (PARTITION BY source, file_id ORDER BY instant)
