SELECT * FROM staging_rows
