WITH members AS (SELECT exam_year, school_id, grade FROM {{load_candidates}})
SELECT
    exam_year, school_id, school_name, county, locality, present, mean,
    rank() OVER (PARTITION BY exam_year ORDER BY mean DESC) AS national_rank,
    rank() OVER (PARTITION BY exam_year, county ORDER BY mean DESC) AS county_rank,
    rank() OVER (PARTITION BY exam_year, county, locality ORDER BY mean DESC) AS locality_rank
FROM {{member_statistics}} JOIN {{patch_registry}} USING (exam_year, school_id)
WHERE present >= 10
