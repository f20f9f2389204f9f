WITH report AS {{entity_report}}
SELECT
    r.exam_year, r.level, r.entity_id, r.name, r.present, r.mean,
    p.level IS NOT NULL AS has_previous,
    r.present - p.present AS present_change,
    r.absent - p.absent AS absent_change,
    if(r.present > 0 AND p.present > 0, r.mean - p.mean, NULL) AS mean_change,
    if(r.present > 0 AND p.present > 0, r.n10 - p.n10, NULL) AS n10_change,
    if(r.present > 0 AND p.present > 0, r.m10 - p.m10, NULL) AS m10_change
FROM report r
LEFT JOIN report p ON p.exam_year = r.exam_year - 1 AND p.level = r.level
    AND p.entity_id = r.entity_id
