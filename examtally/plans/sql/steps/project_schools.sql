SELECT * EXCLUDE (file_id, record_no) FROM {{read_registry_files}}
