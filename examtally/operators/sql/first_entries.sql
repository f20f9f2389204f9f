-- The first registry entry of each school code and year.
SELECT *
FROM school_registry
WHERE school_id IS NOT NULL
QUALIFY entry_id = min(entry_id) OVER (PARTITION BY exam_year, school_id)
