SELECT exam_year, level, entity_id, name, mean AS value FROM {{entity_report}}
