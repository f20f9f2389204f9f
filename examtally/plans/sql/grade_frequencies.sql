SELECT DISTINCT
    exam_year, level, entity_id, grade,
    count(*) OVER (PARTITION BY exam_year, level, entity_id, grade) AS candidates,
    rank() OVER (PARTITION BY exam_year, level, entity_id ORDER BY grade DESC) - 1 AS better,
    count(*) OVER (PARTITION BY exam_year, level, entity_id) AS present
FROM {{entity_members}}
WHERE grade > 0
