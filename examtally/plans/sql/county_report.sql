-- A school's absentees are placed in the school's county.
WITH people AS (
    SELECT exam_year, coalesce(county, '') AS county, area, grade
    FROM {{tag_candidate_area}} WHERE grade > 0
    UNION ALL
    SELECT exam_year, coalesce(s.county, ''), if(area = 'RURAL', 'RURAL', 'URBAN'), NULL
    FROM {{load_candidates}} c JOIN {{patch_registry}} s USING (exam_year, school_id)
    WHERE NOT is_present
),
territories AS (
    SELECT exam_year, 0 AS level, 'RO' AS code, 'ROMÂNIA' AS name, area, grade FROM people
    UNION ALL
    SELECT exam_year, 1, county, coalesce(county_name, ''), area, grade
    FROM people LEFT JOIN counties USING (county)
),
labelled AS (
    SELECT exam_year, level, code, code AS entity_id, name, 'GLOBAL' AS area, grade FROM territories
    UNION ALL
    SELECT exam_year, level, code, code || ':' || area, name || ' (' || area || ')', area, grade
    FROM territories
),
members AS (SELECT exam_year, level, entity_id, grade FROM labelled),
report AS (
    SELECT *
    FROM (
        SELECT * EXCLUDE (grade) FROM labelled
        UNION BY NAME SELECT *, 'RO' AS code FROM {{national_entities}}
    )
    LEFT JOIN {{member_statistics}} USING (exam_year, level, entity_id)
    LEFT JOIN {{member_buckets}} USING (exam_year, level, entity_id)
)
SELECT
    exam_year, level, entity_id, name, area,
    coalesce(COLUMNS('^(present|absent)$'), 0) AS '\1',
    coalesce(mean, 0.00) AS mean,
    if(present BETWEEN 1 AND 4, NULL, coalesce(COLUMNS('^([nm]10)$'), 0.00)) AS '\1',
    if(present = 1, NULL, coalesce(COLUMNS('^([nm]25)$'), 0.00)) AS '\1',
    coalesce(COLUMNS('^([nm]50)$'), 0.00) AS '\1',
    coalesce(COLUMNS('^(p[0-9]+)$'), 0) AS '\1',
    (row_number() OVER (
        PARTITION BY exam_year ORDER BY level, code, area <> 'GLOBAL', area <> 'URBAN'
    ))::INT AS row_id
FROM report
