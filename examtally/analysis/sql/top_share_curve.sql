WITH ranked AS (
    SELECT
        exam_year, level, entity_id, mev,
        row_number() OVER best_first AS k, (sum(mev) OVER best_first * 100)::BIGINT AS points
    FROM {{scoped_records}}
    WHERE mev > 0 AND level <= 1
    WINDOW best_first AS (PARTITION BY exam_year, level, entity_id ORDER BY mev DESC, record_id)
),
shares AS (
    SELECT *, greatest(1, round(n * percent * 0.01))::BIGINT AS k
    FROM (
        SELECT *, unnest(range(1, 101))::INT AS percent
        FROM (SELECT exam_year, level, entity_id, count(*) AS n FROM ranked GROUP BY ALL)
    )
)
SELECT
    exam_year, level, entity_id, percent, k, mev AS cutoff,
    ((2 * points + k) // (2 * k) * 0.01)::DECIMAL(4, 2) AS top_mean
FROM shares JOIN ranked USING (exam_year, level, entity_id, k)
