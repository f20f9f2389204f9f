SELECT * FROM {{patch_registry}} ANTI JOIN {{load_candidates}} USING (exam_year, school_id)
