WITH merged AS {{merged_records}},
report AS (WITH candidate_results AS (SELECT * FROM merged) SELECT * FROM {{entity_report}}),
territories AS (WITH candidate_results AS (SELECT * FROM merged) SELECT * FROM {{county_report}}),
exported AS {{addressable_entities}},
sides AS (
    SELECT false AS is_due, * FROM exported
    UNION ALL
    SELECT true, * FROM report WHERE exam_year IN (SELECT exam_year FROM exported)
    QUALIFY level = min(level) OVER (PARTITION BY exam_year, entity_id)
),
texts AS (
    SELECT is_due, exam_year, level, COLUMNS(* EXCLUDE (is_due, exam_year, level))::VARCHAR
    FROM sides
),
figures AS (
    SELECT
        exam_year, level, entity_id, field,
        bool_or(is_due) AS is_wanted, bool_or(NOT is_due) AS is_found,
        max(value) FILTER (is_due) IS DISTINCT FROM max(value) FILTER (NOT is_due) AS differs
    FROM texts UNPIVOT INCLUDE NULLS (
        value FOR field IN (COLUMNS(* EXCLUDE (is_due, exam_year, level, entity_id)))
    )
    GROUP BY exam_year, level, entity_id, field
)
SELECT
    'export' AS output, exam_year, level, entity_id,
    CASE
        WHEN NOT is_found THEN 'missing'
        WHEN NOT is_wanted THEN 'surplus'
        WHEN bool_or(differs) THEN 'wrong'
        ELSE 'right'
    END AS verdict,
    string_agg(field, ',' ORDER BY field) FILTER (differs AND is_found AND is_wanted)
        AS wrong_fields
FROM figures
GROUP BY exam_year, level, entity_id, is_found, is_wanted
UNION ALL
SELECT 'report', exam_year, level, entity_id, 'right', NULL FROM report
UNION ALL
SELECT 'county_report', exam_year, level, entity_id, 'right', NULL FROM territories
