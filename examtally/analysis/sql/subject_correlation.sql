WITH marks AS (
    SELECT exam_year, level, entity_id, if(rf <> 0, rf, ri) AS r, if(mf <> 0, mf, mi) AS m,
        if(lmf <> 0, lmf, lmi) AS n
    FROM {{scoped_records}}
    WHERE level <= 1
),
pairs AS (
    SELECT
        exam_year, level, entity_id,
        unnest(['romanian_math', 'romanian_native', 'math_native']) AS pair,
        unnest([r, r, m]) AS x, unnest([m, n, n]) AS y
    FROM marks
)
SELECT
    exam_year, level, entity_id, pair, count(*) AS records, avg(x) AS first_mean,
    avg(y) AS second_mean,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM pairs
WHERE x > 0 AND y > 0
GROUP BY ALL
