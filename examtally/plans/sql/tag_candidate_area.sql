SELECT exam_year, candidate_id, c.county, school_id, grade,
    if(area = 'RURAL', 'RURAL', 'URBAN') AS area
FROM {{load_candidates}} c
LEFT JOIN {{patch_registry}} s USING (exam_year, school_id)
