-- The statistics of the present candidates of each school code.
WITH members AS (SELECT exam_year, school_id, grade FROM {{load_candidates}} WHERE is_present)
SELECT * FROM {{member_statistics}}
