SELECT exam_year, level, entity_id, school_id, area, locality, school_name
FROM (
    SELECT exam_year, level, entity_id, min(own_school) AS school_id
    FROM {{entity_members}} GROUP BY ALL
)
JOIN {{patch_registry}} USING (exam_year, school_id)
