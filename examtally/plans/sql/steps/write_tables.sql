SELECT 'schools' AS stored_table, exam_year, count(*) AS stored_rows
FROM {{load_schools}} GROUP BY ALL
UNION ALL
SELECT 'candidates', exam_year, count(*) FROM {{load_candidates}} GROUP BY ALL
