WITH matched AS {{candidates_with_schools}},
scoped AS (
    WITH candidate_results AS (SELECT * FROM matched)
    SELECT exam_year, level, entity_id, coalesce(school_type, '') AS school_type, school_id, grade
    FROM {{scoped_records}}
    WHERE level <= 1
),
members AS (SELECT * EXCLUDE (school_id) FROM scoped)
SELECT *
FROM (
    SELECT exam_year, level, entity_id, school_type, count(DISTINCT school_id) AS schools
    FROM scoped GROUP BY ALL
)
JOIN {{member_statistics}} USING (exam_year, level, entity_id, school_type)
