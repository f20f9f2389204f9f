WITH report AS (
    SELECT * REPLACE (entity_id[:-7] AS entity_id)
    FROM {{entity_report}} WHERE level <= 1 AND present > 0
)
SELECT
    exam_year, level, entity_id,
    u.present AS urban_present, r.present AS rural_present, u.mean AS urban_mean,
    r.mean AS rural_mean,
    u.mean - r.mean AS mean_gap, u.m10 - r.m10 AS m10_gap, u.n50 - r.n50 AS n50_gap,
    rank() OVER (PARTITION BY exam_year, level ORDER BY u.mean - r.mean DESC) AS gap_rank
FROM report u JOIN report r USING (exam_year, level, entity_id)
WHERE u.area = 'URBAN' AND r.area = 'RURAL'
