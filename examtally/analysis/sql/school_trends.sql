WITH RECURSIVE graded AS (
    SELECT exam_year, school_id, mev AS grade
    FROM candidate_results WHERE mev > 0 AND school_id IS NOT NULL
),
own AS (WITH members AS (SELECT * FROM graded) SELECT * FROM {{member_statistics}}),
pooled AS (
    WITH members AS (SELECT * REPLACE (exam_year + unnest([0, 1, 2]) AS exam_year) FROM graded)
    SELECT * FROM {{member_statistics}}
),
runs AS (
    SELECT exam_year, school_id, mean, 0 AS length FROM own
    UNION ALL
    SELECT o.exam_year, o.school_id, o.mean, r.length + 1
    FROM runs r JOIN own o ON o.school_id = r.school_id AND o.exam_year = r.exam_year + 1
        AND o.mean > r.mean
)
SELECT
    exam_year, school_id, own.present AS grades, own.mean,
    pooled.present AS pooled_grades, pooled.mean AS pooled_mean, pooled.n10 AS pooled_n10,
    max(length) AS rising_years
FROM own JOIN pooled USING (exam_year, school_id) JOIN runs USING (exam_year, school_id)
GROUP BY ALL
