SELECT * FROM load_manifest
