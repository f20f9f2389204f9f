WITH members AS (SELECT exam_year, county, area, grade FROM {{tag_candidate_area}})
SELECT exam_year, county, area, present, absent, if(present > 0, mean, NULL) AS mean
FROM {{member_statistics}}
