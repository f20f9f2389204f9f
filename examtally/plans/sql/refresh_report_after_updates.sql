WITH merged AS {{merged_records}},
earlier AS {{entity_report}},
later AS (WITH candidate_results AS (SELECT * FROM merged) SELECT * FROM {{entity_report}})
SELECT
    later.*,
    CASE
        WHEN earlier.level IS NULL THEN 'added'
        WHEN later IS DISTINCT FROM earlier THEN 'changed'
        ELSE 'same'
    END AS change
FROM later LEFT JOIN earlier USING (exam_year, level, entity_id)
