WITH papers AS (
    SELECT
        record_id, exam_year, candidate_id, mev,
        [if(rf <> 0, rf, ri), if(mf <> 0, mf, mi), if(lmf <> 0, lmf, lmi)] AS marks,
        coalesce(marks[1], 0) <= 0 OR coalesce(marks[2], 0) <= 0 OR coalesce(marks[3], 0) < 0
            AS is_missing
    FROM candidate_results
    WHERE mev > 0
),
summed AS (
    SELECT *, len(list_filter(marks, lambda mark: mark > 0)) AS n, list_sum(marks) AS total
    FROM papers
)
SELECT
    record_id, exam_year, candidate_id, mev,
    if(is_missing, NULL, ((200 * total)::BIGINT + n) // (2 * n) * 0.01)::DECIMAL(4, 2)
        AS paper_mean,
    if(is_missing, 'missing_paper', 'mismatch') AS problem
FROM summed
WHERE is_missing OR abs(total - n * mev) >= n * 0.01
