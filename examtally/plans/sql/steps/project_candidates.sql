SELECT file_id, record_no, exam_year, candidate_id, county, school_id, mev AS grade
FROM {{read_candidate_files}}
