SELECT
    s.* EXCLUDE (origin),
    count(*) FILTER (is_present) AS present, count(*) FILTER (NOT is_present) AS absent
FROM {{patch_registry}} s
JOIN {{load_candidates}} c USING (exam_year, school_id)
GROUP BY ALL
