WITH tagged AS (
    SELECT candidate_id, exam_year, county, area, school_id, grade
    FROM {{tag_candidate_area}}
    WHERE exam_year = 2024
)
SELECT 'B' AS scope, * FROM tagged WHERE county = 'B'
UNION ALL
SELECT 'RO:RURAL', * FROM tagged WHERE area = 'RURAL'
UNION ALL
SELECT 'B:URBAN', * FROM tagged WHERE county = 'B' AND area = 'URBAN'
