SELECT
    exam_year, candidate_id, c.county, county_name, school_id, grade,
    locality, village, area, school_type, school_name
FROM {{load_candidates}} c
JOIN {{patch_registry}} s USING (exam_year, school_id)
LEFT JOIN counties ON counties.county = c.county
