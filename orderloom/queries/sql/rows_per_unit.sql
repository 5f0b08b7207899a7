SELECT source, source_file_id, sheet_kind, count(*) AS stored_rows FROM main_rows GROUP BY ALL
