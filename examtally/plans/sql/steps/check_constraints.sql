SELECT if(candidate_id IS NULL, 'null_key', 'duplicate_key') AS rule, exam_year,
    coalesce(candidate_id, '') AS bad_value, count(*) AS row_count
FROM candidate_results
GROUP BY exam_year, candidate_id
HAVING candidate_id IS NULL OR row_count > 1
UNION ALL
SELECT 'null_county', exam_year, '', count(*)
FROM candidate_results WHERE county IS NULL GROUP BY ALL
UNION ALL
SELECT 'null_school_id', exam_year, '', count(*)
FROM candidate_results WHERE school_id IS NULL GROUP BY ALL
