-- uses: main_with_fields
WITH ranked AS (
    SELECT *, count(*) OVER subject AS group_rows,
           rank() OVER (subject ORDER BY source_yyyymm DESC, source_file_id DESC,
                                         drive_modified_time DESC NULLS LAST) AS age
    FROM (SELECT *, if(sheet_kind IN ('cancel', 'expired'), fields['updated_at'], NULL) AS updated_at_text
          FROM main_with_fields)
    WINDOW subject AS (PARTITION BY source, sheet_kind, order_name, lineitem_id, updated_at_text)
)
SELECT source, sheet_kind, order_name, lineitem_id, updated_at_text, source_row_number, source_file_id,
       drive_modified_time, row_hash, ingested_at, group_rows
FROM ranked
WHERE age = 1
QUALIFY row_number() OVER (
    PARTITION BY source, sheet_kind, order_name, lineitem_id, updated_at_text, source_row_number
    ORDER BY ingested_at, row_hash) = 1
