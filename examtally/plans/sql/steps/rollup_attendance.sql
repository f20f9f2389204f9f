SELECT
    exam_year, level, entity_id,
    count(*) FILTER (grade > 0) AS present, count(*) FILTER (coalesce(grade, 0) <= 0) AS absent
FROM {{entity_members}}
GROUP BY ALL
