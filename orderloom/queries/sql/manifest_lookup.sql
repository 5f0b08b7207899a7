-- uses: target_files
SELECT * FROM load_manifest SEMI JOIN target_files USING (source, source_file_id)
