-- The listing log with each entry's time as an instant, or null.
SELECT source, file_id, file_name, polled_at, modified_time AS modified_text,
       try_cast(format('{}-{}-{}T{}:{}:{}.{}{}', part.year, part.month, part.day, part.hour, rpad(part.minute, 2, '0'),
                       rpad(part.second, 2, '0'), rpad(part.fraction, 6, '0'), part.zone) AS TIMESTAMPTZ) AS instant
FROM (
    SELECT *, regexp_extract(
        modified_time,
        '^(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)$',
        ['year', 'month', 'day', 'hour', 'minute', 'second', 'fraction', 'zone']) AS part
    FROM listing_polls
)
