-- The first patch written for each old code and year.
SELECT exam_year, old_id, new_id
FROM code_remaps
QUALIFY remap_id = min(remap_id) OVER (PARTITION BY exam_year, old_id)
