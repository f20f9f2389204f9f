SELECT * FROM {{patch_registry}} SEMI JOIN {{load_candidates}} USING (exam_year, school_id)
