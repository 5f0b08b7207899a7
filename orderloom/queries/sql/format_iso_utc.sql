SELECT DISTINCT file_id, modified_time,
       replace(strftime(make_timestamp(epoch_us(modified_time)), '%Y-%m-%dT%H:%M:%S.%fZ'),
               '.000000', '') AS modified_text
FROM drive_files
