SELECT * EXCLUDE (record_id) FROM candidate_results
UNION ALL BY NAME
SELECT * EXCLUDE (file_id, record_no) FROM {{read_candidate_files}}
