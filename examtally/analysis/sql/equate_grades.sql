WITH graded AS (
    SELECT exam_year, school_id, (mev * 100)::BIGINT AS points FROM candidate_results WHERE mev > 0
),
standings AS (
    SELECT DISTINCT
        exam_year, points,
        count(*) OVER (PARTITION BY exam_year ORDER BY points) AS covered,
        count(*) OVER (PARTITION BY exam_year) AS n
    FROM graded
),
scale AS (
    SELECT s.exam_year, s.points, min(b.points) AS equated
    FROM standings s
    JOIN standings b ON b.exam_year = (SELECT max(exam_year) FROM graded)
        AND b.covered * s.n >= s.covered * b.n
    GROUP BY ALL
)
SELECT
    exam_year, school_id, count(*) AS grades,
    ((2 * sum(points)::BIGINT + grades) // (2 * grades) * 0.01)::DECIMAL(4, 2) AS mean,
    ((2 * sum(equated)::BIGINT + grades) // (2 * grades) * 0.01)::DECIMAL(4, 2) AS equated_mean
FROM graded JOIN scale USING (exam_year, points)
WHERE school_id IS NOT NULL
GROUP BY exam_year, school_id
