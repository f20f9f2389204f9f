-- Every cleaned registry entry and hand-kept school, under the code that it claims.
SELECT
    e.exam_year, coalesce(r.new_id, e.school_id) AS school_id, county,
    if(starts_with(locality, 'BUCUREŞTI'), substr(locality, 11), locality) AS locality,
    if(starts_with(e.locality, 'BUCUREŞTI'), substr(e.locality, 11), village) AS village,
    area,
    if(regexp_matches(school_name, '(?i)^(liceul|colegiul)'), 'liceu', 'scoala') AS school_type,
    school_name,
    if(r.new_id IS NULL, 'registry', 'remapped') AS origin,
    entry_id AS source_id
FROM school_registry e
LEFT JOIN {{effective_remaps}} r ON r.exam_year = e.exam_year AND r.old_id = e.school_id
WHERE e.school_id IS NOT NULL
UNION ALL
SELECT exam_year, school_id, county, locality, village, area, school_type, school_name, 'added',
    extra_id
FROM extra_schools
