SELECT u.*, e.exam_year AS registry_year, county, locality, area, school_name
FROM (
    SELECT exam_year, school_id, count(*) AS records
    FROM candidate_results WHERE school_id IS NOT NULL GROUP BY ALL
) u
ASOF LEFT JOIN {{first_entries}} e ON u.school_id = e.school_id AND u.exam_year >= e.exam_year
