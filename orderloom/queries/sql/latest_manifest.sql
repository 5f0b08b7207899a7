-- uses: target_files, unit_states
SELECT * FROM unit_states SEMI JOIN target_files USING (source, source_file_id)
