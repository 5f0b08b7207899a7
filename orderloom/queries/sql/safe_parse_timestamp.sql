-- uses: json_value
SELECT * EXCLUDE (field_value), field_value AS time_text,
       CASE WHEN regexp_full_match(field_value, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
            THEN timezone('UTC', try_strptime(field_value, '%Y-%m-%d %H:%M:%S')) END AS parsed_time
FROM "json_value"
WHERE field_name IN ('created_at', 'updated_at', 'cancelled_at') AND field_value IS NOT NULL
