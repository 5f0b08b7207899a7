-- uses: staged_typed
WITH tried AS (
    SELECT source, source_file_id, sheet_kind, 'default' AS key_choice,
           [order_name, lineitem_id] || CASE sheet_kind WHEN 'cancel' THEN [fields['cancelled_at']]
                                                        WHEN 'expired' THEN [fields['updated_at']]
                                                        ELSE [] END AS parts
    FROM staged_typed
    UNION ALL
    SELECT source, source_file_id, sheet_kind, 'fallback',
           [order_name, lineitem_id, source_row_number::VARCHAR,
            CASE sheet_kind WHEN 'shipping' THEN shipping_lines_ids
                            WHEN 'cancel' THEN fields['updated_at'] ELSE lineitem_sku END]
    FROM staged_typed
),
judged AS (
    SELECT *, list_contains([coalesce(part, '') FOR part IN parts], '') AS blank,
           count(*) OVER (PARTITION BY source, source_file_id, sheet_kind, key_choice, parts) > 1 AS repeated
    FROM tried
)
SELECT source, sheet_kind, key_choice, count(DISTINCT source_file_id) AS unit_count,
       count(DISTINCT source_file_id) FILTER (blank OR repeated) AS rejected_units,
       count(*) FILTER (blank) AS null_key_rows, count(*) FILTER (repeated) AS duplicate_key_rows
FROM judged
GROUP BY ALL
