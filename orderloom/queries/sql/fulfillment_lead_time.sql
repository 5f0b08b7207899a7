-- uses: lines_with_events
WITH gathered AS (
    SELECT source, shipping_code, count(*) FILTER (waited >= 0) AS line_count,
           count(*) FILTER (waited < 0) AS negative_lines,
           list(waited ORDER BY waited) FILTER (waited >= 0) AS leads
    FROM (SELECT *, floor((epoch_us(shipped_at) - epoch_us(created_at)) / 1e6)::BIGINT AS waited
          FROM lines_with_events)
    WHERE waited IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (leads), leads[(line_count + 1) // 2] AS median_seconds,
       leads[(9 * line_count + 9) // 10] AS p90_seconds, leads[-1] AS max_seconds
FROM gathered
