-- Every record once for the nation, once for its county and once for its school.
SELECT 0 AS level, 'RO' AS entity_id, * FROM candidate_results
UNION ALL
SELECT 1, coalesce(county, ''), * FROM candidate_results
UNION ALL
SELECT 3, school_id::VARCHAR, * FROM candidate_results WHERE school_id IS NOT NULL
