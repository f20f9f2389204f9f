-- The first record of each candidate and year.
SELECT *
FROM candidate_results
WHERE candidate_id IS NOT NULL
QUALIFY record_id = min(record_id) OVER (PARTITION BY exam_year, candidate_id)
