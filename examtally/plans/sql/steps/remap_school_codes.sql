SELECT entry_id, e.exam_year, coalesce(new_id, school_id) AS school_id,
    if(new_id IS NULL, 'registry', 'remapped') AS origin
FROM {{first_entries}} e
LEFT JOIN {{effective_remaps}} r ON r.exam_year = e.exam_year AND r.old_id = e.school_id
