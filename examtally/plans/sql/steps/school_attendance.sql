SELECT exam_year, school_id, count(*) FILTER (is_present) AS present,
    count(*) FILTER (NOT is_present) AS absent
FROM {{load_candidates}}
WHERE school_id IS NOT NULL
GROUP BY ALL
