-- A record without a candidate stands in for each year, so that the year gets its national rows.
WITH listed_years AS (SELECT DISTINCT exam_year FROM candidate_results),
merged AS (
    SELECT 0 AS record_id, * FROM {{merge_result_updates}} SEMI JOIN listed_years USING (exam_year)
    UNION ALL BY NAME
    SELECT * FROM listed_years
),
from_files AS (
    WITH candidate_results AS (
        SELECT [file_id, record_no] AS record_id, * FROM {{read_candidate_files}}
        UNION ALL BY NAME
        SELECT DISTINCT exam_year FROM candidate_files
    ),
    school_registry AS (
        SELECT row_number() OVER (ORDER BY file_id, record_no) AS entry_id, *
        FROM {{read_registry_files}}
    )
    SELECT * FROM {{dashboard_charts}} ANTI JOIN listed_years USING (exam_year)
),
first_charts AS {{dashboard_charts}},
final_charts AS (
    WITH candidate_results AS (SELECT * FROM merged) SELECT * FROM {{dashboard_charts}}
)
SELECT final_charts.*, first_charts.value AS first_value
FROM final_charts LEFT JOIN first_charts USING (exam_year, position, point)
UNION ALL
SELECT *, value FROM from_files
