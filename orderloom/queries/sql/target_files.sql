-- The order spreadsheets of the listing.
SELECT DISTINCT source, file_id AS source_file_id, file_name AS source_file_name,
       right(file_name, 6) AS source_yyyymm, modified_time AS drive_modified_time
FROM drive_files
WHERE NOT trashed
  AND mime_type = 'application/vnd.google-apps.spreadsheet'
  AND regexp_full_match(file_name, 'monthly_order_\p{Nd}{6}')
