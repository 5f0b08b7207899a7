-- Each file of the listing or its log, and how the two differ.
-- uses: timed_polls
SELECT source, file_id, logged.instant AS logged_time, listed.modified_time AS listed_time,
       CASE WHEN listed_time IS NULL THEN 'gone'
            WHEN listed.trashed THEN 'trashed'
            WHEN logged_time IS NULL THEN 'unlogged'
            WHEN listed_time > logged_time THEN 'edited'
            WHEN listed_time < logged_time THEN 'backdated'
            WHEN listed.file_name != logged.file_name THEN 'renamed'
            ELSE 'same' END AS change_type
FROM (SELECT DISTINCT * FROM drive_files) AS listed
FULL JOIN (
    SELECT * FROM timed_polls
    WHERE instant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, file_id ORDER BY instant DESC, file_name DESC) = 1
) AS logged USING (source, file_id)
