WITH checked AS (
    SELECT
        exam_year, true AS is_candidate,
        candidate_id IS NULL OR count(*) OVER (PARTITION BY exam_year, candidate_id) > 1 AS is_bad
    FROM candidate_results
    UNION ALL
    SELECT exam_year, false,
        school_id IS NULL OR count(*) OVER (PARTITION BY exam_year, school_id) > 1
    FROM school_registry
),
years AS (
    SELECT
        exam_year,
        CASE
            WHEN count(DISTINCT is_candidate) < 2 THEN 'empty'
            WHEN bool_or(is_bad) THEN 'rejected'
            ELSE 'loaded'
        END AS status,
        count(*) FILTER (is_candidate) AS candidate_rows,
        count(*) FILTER (NOT is_candidate) AS registry_rows,
        count(*) FILTER (is_candidate AND is_bad) AS bad_candidate_rows,
        count(*) FILTER (NOT is_candidate AND is_bad) AS bad_registry_rows
    FROM checked
    GROUP BY exam_year
)
SELECT *, if(status = 'loaded', candidate_rows, 0) AS stored_candidates FROM years
