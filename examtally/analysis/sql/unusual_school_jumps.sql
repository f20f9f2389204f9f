WITH schools AS (
    SELECT exam_year, school_id, national, count(*) AS n, avg(mev) AS mean,
        var_samp(mev) AS variance
    FROM (
        SELECT *, avg(mev) OVER (PARTITION BY exam_year) AS national
        FROM candidate_results WHERE mev > 0
    )
    GROUP BY ALL
    HAVING n >= 10
)
SELECT
    s.exam_year, s.school_id, s.n AS grades, p.n AS previous_grades, s.mean,
    p.mean AS previous_mean,
    (s.mean - p.mean - s.national + p.national) / nullif(sqrt(s.variance / s.n + p.variance / p.n),
        0) AS z
FROM schools s JOIN schools p ON p.school_id = s.school_id AND p.exam_year = s.exam_year - 1
WHERE abs(z) >= 3
