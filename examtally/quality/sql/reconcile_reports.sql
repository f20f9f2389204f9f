WITH m AS (SELECT * EXCLUDE (name, area) FROM {{entity_report}} WHERE level <= 1),
c AS (SELECT * EXCLUDE (name, area, row_id) FROM {{county_report}})
SELECT
    exam_year, level, entity_id,
    CASE
        WHEN c.present IS NULL THEN 'main_only'
        WHEN m.present IS NULL THEN 'county_only'
        WHEN c IS NOT DISTINCT FROM m THEN 'equal'
        ELSE 'different'
    END AS status,
    c.present - m.present AS present_diff, c.absent - m.absent AS absent_diff,
    c.mean - m.mean AS mean_diff, c.n10 - m.n10 AS n10_diff, c.m10 - m.m10 AS m10_diff
FROM m FULL JOIN c USING (exam_year, level, entity_id)
