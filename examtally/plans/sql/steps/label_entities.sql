SELECT DISTINCT exam_year, level, entity_id, name, area FROM {{entity_members}}
