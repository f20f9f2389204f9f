WITH ranked AS (
    SELECT
        exam_year, candidate_id, county, school_id, grade,
        rank() OVER (PARTITION BY exam_year ORDER BY grade DESC) AS national_rank,
        if(county IS NULL, NULL, rank() OVER (PARTITION BY exam_year, county ORDER BY grade DESC))
            AS county_rank,
        if(school_id IS NULL, NULL,
            rank() OVER (PARTITION BY exam_year, school_id ORDER BY grade DESC)) AS school_rank,
        count(*) OVER (PARTITION BY exam_year) AS n
    FROM {{load_candidates}}
    WHERE is_present
)
SELECT * EXCLUDE (n), ((20000 * national_rank + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS top_percent
FROM ranked
