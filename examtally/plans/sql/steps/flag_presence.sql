SELECT record_id, exam_year, mev AS grade, coalesce(mev > 0, false) AS is_present
FROM candidate_results
