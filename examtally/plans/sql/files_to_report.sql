-- A record without a candidate stands in for each year, so that the year gets its national rows.
WITH candidate_results AS (
    SELECT [file_id, record_no] AS record_id, * FROM {{read_candidate_files}}
    UNION ALL BY NAME
    SELECT DISTINCT exam_year FROM candidate_files
),
school_registry AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS entry_id, *
    FROM {{read_registry_files}}
)
SELECT * FROM {{entity_report}}
