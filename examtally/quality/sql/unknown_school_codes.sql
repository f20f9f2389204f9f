WITH schools AS {{patch_registry}},
members AS (
    SELECT exam_year, school_id, grade
    FROM {{load_candidates}} ANTI JOIN schools USING (exam_year, school_id)
    WHERE school_id IS NOT NULL
)
SELECT
    exam_year, school_id, present, absent, if(present > 0, mean, NULL) AS mean,
    (
        SELECT max(s.exam_year) FROM schools s
        WHERE s.school_id = u.school_id AND s.exam_year < u.exam_year
    ) AS last_listed_year
FROM {{member_statistics}} u
