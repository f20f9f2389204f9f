-- The results after all updates, as records. One without a candidate stands in for each listed
-- year, so that the year keeps its national rows.
SELECT 0 AS record_id, * FROM {{merge_result_updates}}
UNION ALL BY NAME
SELECT DISTINCT exam_year FROM candidate_results
