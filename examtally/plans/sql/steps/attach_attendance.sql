SELECT * FROM {{patch_registry}} LEFT JOIN {{school_attendance}} USING (exam_year, school_id)
