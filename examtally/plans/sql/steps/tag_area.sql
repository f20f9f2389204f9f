SELECT record_id, exam_year, school_id, if(area = 'RURAL', 'RURAL', 'URBAN') AS area
FROM candidate_results LEFT JOIN {{patch_registry}} USING (exam_year, school_id)
