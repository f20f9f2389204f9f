WITH candidates AS {{load_candidates}}
SELECT
    exam_year, school_id, county, locality, school_type, school_name, origin,
    (
        SELECT max(c.exam_year) FROM candidates c
        WHERE c.school_id = s.school_id AND c.exam_year < s.exam_year
    ) AS last_active_year
FROM {{patch_registry}} s ANTI JOIN candidates USING (exam_year, school_id)
