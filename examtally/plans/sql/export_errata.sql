WITH merged AS {{merged_records}},
earlier AS {{export_report_json}},
later AS (WITH candidate_results AS (SELECT * FROM merged) SELECT * FROM {{export_report_json}}),
releases AS (
    SELECT false AS is_new, * FROM earlier
    UNION ALL
    SELECT true, * FROM later WHERE exam_year IN (SELECT exam_year FROM earlier)
),
texts AS (SELECT is_new, exam_year, COLUMNS(* EXCLUDE (is_new, exam_year))::VARCHAR FROM releases),
figures AS (
    SELECT * FROM texts
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (is_new, exam_year, entity_id))))
)
SELECT
    exam_year, entity_id,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'added' ELSE 'removed' END
        AS change,
    field, max(value) FILTER (NOT is_new) AS old_value, max(value) FILTER (is_new) AS new_value
FROM figures
GROUP BY exam_year, entity_id, field
HAVING old_value IS DISTINCT FROM new_value
