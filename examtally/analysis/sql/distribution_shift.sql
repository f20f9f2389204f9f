WITH graded AS (SELECT exam_year, level, entity_id, mev FROM {{scoped_records}} WHERE mev > 0),
gaps AS (
    SELECT
        exam_year, level, entity_id, mev,
        count(*) FILTER (is_now) OVER scope AS grades,
        count(*) FILTER (NOT is_now) OVER scope AS previous_grades,
        count(*) FILTER (is_now) OVER (scope ORDER BY mev) * previous_grades
            - count(*) FILTER (NOT is_now) OVER (scope ORDER BY mev) * grades AS gap
    FROM (
        SELECT *, true AS is_now FROM graded
        UNION ALL
        SELECT * REPLACE (exam_year + 1 AS exam_year), false FROM graded
    )
    WINDOW scope AS (PARTITION BY exam_year, level, entity_id)
)
SELECT
    exam_year, level, entity_id, grades, previous_grades,
    abs(gap) / (grades * previous_grades) AS distance, mev AS at_grade,
    CASE sign(gap) WHEN 1 THEN 'down' WHEN -1 THEN 'up' ELSE 'none' END AS direction
FROM gaps
WHERE grades > 0 AND previous_grades > 0
QUALIFY row_number() OVER (PARTITION BY exam_year, level, entity_id ORDER BY abs(gap) DESC, mev) = 1
