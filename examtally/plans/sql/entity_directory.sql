SELECT exam_year, level, entity_id, name, area, count(school_id) AS members
FROM (SELECT * FROM {{entity_members}} UNION ALL BY NAME SELECT * FROM {{national_entities}})
GROUP BY ALL
