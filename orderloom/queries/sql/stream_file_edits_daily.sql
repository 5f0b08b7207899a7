-- uses: timed_polls
SELECT source, CAST(make_timestamp(epoch_us(instant)) + INTERVAL 9 HOUR AS DATE) AS edit_date,
       count(DISTINCT (file_id, instant)) AS version_count, count(DISTINCT file_id) AS file_count,
       max(instant) AS last_modified_time
FROM timed_polls
WHERE instant IS NOT NULL
GROUP BY ALL
