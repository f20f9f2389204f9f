WITH merged AS {{merged_records}},
earlier AS (SELECT * EXCLUDE (row_id) FROM {{county_report}}),
numbered AS (WITH candidate_results AS (SELECT * FROM merged) SELECT * FROM {{county_report}}),
later AS (SELECT * EXCLUDE (row_id) FROM numbered),
statuses AS (WITH candidate_results AS (SELECT * FROM merged) SELECT * FROM {{reconcile_reports}})
SELECT
    numbered.*,
    CASE
        WHEN earlier.level IS NULL THEN 'added'
        WHEN later IS DISTINCT FROM earlier THEN 'changed'
        ELSE 'same'
    END AS change,
    status AS main_status
FROM numbered
JOIN later USING (exam_year, level, entity_id)
JOIN statuses USING (exam_year, level, entity_id)
LEFT JOIN earlier USING (exam_year, level, entity_id)
