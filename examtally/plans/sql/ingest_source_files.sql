WITH candidate_results AS (
    SELECT [file_id, record_no] AS record_id, * FROM {{read_candidate_files}}
),
school_registry AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS entry_id, *
    FROM {{read_registry_files}}
)
SELECT * FROM {{load_schools}}
