SELECT
    exam_year, entity_id, name AS nume, level AS nivel, area AS mediu,
    present AS prez, absent AS abs, mean AS med, COLUMNS('^[nmp][0-9]+$')
FROM {{addressable_entities}}
