WITH updated AS (SELECT DISTINCT exam_year FROM result_updates WHERE candidate_id IS NOT NULL),
earlier AS {{entity_report}}
SELECT
    exam_year, level, entity_id, (exam_year IN (FROM updated))::INT AS releases_back,
    name, present, absent, mean, NULL::VARCHAR AS change, NULL::DECIMAL(5, 2) AS mean_change
FROM earlier
UNION ALL
SELECT
    exam_year, level, entity_id, 0, later.name, later.present, later.absent, later.mean,
    if(exam_year IN (SELECT exam_year FROM earlier), change, NULL), later.mean - earlier.mean
FROM {{refresh_report_after_updates}} later
SEMI JOIN updated USING (exam_year)
LEFT JOIN earlier USING (exam_year, level, entity_id)
