WITH moves AS (
    SELECT
        exam_year, subject, (floor(initial * 2) * 5)::INT AS from_bucket,
        (floor(final * 2) * 5)::INT AS to_bucket,
        count(*) OVER (PARTITION BY exam_year, subject, from_bucket) AS n
    FROM {{scoped_papers}}
    WHERE level = 0 AND initial > 0 AND final > 0
)
SELECT
    exam_year, subject, from_bucket, to_bucket, count(*) AS appeals,
    ((20000 * appeals + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS share
FROM moves
GROUP BY exam_year, subject, from_bucket, to_bucket, n
