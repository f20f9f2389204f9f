SELECT
    exam_year, county,
    row_number() OVER (PARTITION BY exam_year, county ORDER BY grade DESC, candidate_id) AS place,
    candidate_id, school_id, grade
FROM (SELECT * REPLACE (coalesce(county, '') AS county) FROM {{load_candidates}} WHERE is_present)
QUALIFY place <= round(count(*) OVER (PARTITION BY exam_year, county) * 0.1)
