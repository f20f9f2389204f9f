SELECT DISTINCT
    exam_year, county, grade,
    count(*) OVER (PARTITION BY exam_year, county, grade) AS candidates,
    rank() OVER (PARTITION BY exam_year, county ORDER BY grade DESC) - 1 AS better,
    count(*) OVER (PARTITION BY exam_year, county) AS present
FROM {{load_candidates}}
WHERE is_present
