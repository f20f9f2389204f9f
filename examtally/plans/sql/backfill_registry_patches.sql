WITH no_remaps AS (SELECT * FROM code_remaps WHERE false),
no_extras AS (SELECT * FROM extra_schools WHERE false),
earlier AS (
    WITH code_remaps AS (FROM no_remaps), extra_schools AS (FROM no_extras)
    SELECT * FROM {{entity_report}}
),
earlier_members AS (
    WITH code_remaps AS (FROM no_remaps), extra_schools AS (FROM no_extras)
    SELECT *, true AS was_member FROM {{candidate_entities}}
),
later AS {{entity_report}},
later_members AS (SELECT *, true AS is_member FROM {{candidate_entities}}),
moves AS (
    SELECT
        exam_year, level, entity_id,
        count(*) - count(was_member) AS gained, count(*) - count(is_member) AS lost
    FROM earlier_members FULL JOIN later_members USING (exam_year, candidate_id, level, entity_id)
    GROUP BY ALL
)
SELECT
    exam_year, level, entity_id, later.* EXCLUDE (exam_year, level, entity_id),
    CASE
        WHEN earlier.present IS NULL THEN 'added'
        WHEN later.present IS NULL THEN 'removed'
        WHEN later IS DISTINCT FROM earlier THEN 'changed'
        ELSE 'same'
    END AS change,
    earlier.mean AS mean_before, coalesce(gained, 0) AS gained, coalesce(lost, 0) AS lost
FROM later
FULL JOIN earlier USING (exam_year, level, entity_id)
LEFT JOIN moves USING (exam_year, level, entity_id)
