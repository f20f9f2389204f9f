SELECT
    entry_id, exam_year, school_name,
    if(regexp_matches(school_name, '(?i)^(liceul|colegiul)'), 'liceu', 'scoala') AS school_type
FROM school_registry
