SELECT DISTINCT file_id, file_name,
       CASE WHEN regexp_full_match(file_name, 'monthly_order_\p{Nd}{6}')
            THEN right(file_name, 6) END AS source_yyyymm
FROM drive_files
