SELECT exam_year, level, entity_id, if(grade > 0, grade, NULL) AS grade, count(*) AS candidates
FROM {{entity_members}}
GROUP BY ALL
