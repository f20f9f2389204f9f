WITH requests AS (
    SELECT
        selection_id, (generate_subscripts(entity_ids, 1) - 1)::INT AS position, exam_year,
        unnest(entity_ids) AS entity_id, coalesce(metric, 'mean') AS metric
    FROM chart_selections
)
SELECT
    selection_id, position, exam_year, entity_id, level, name, metric,
    CASE metric
        WHEN 'mean' THEN mean
        WHEN 'n10' THEN n10 WHEN 'm10' THEN m10
        WHEN 'n25' THEN n25 WHEN 'm25' THEN m25
        WHEN 'n50' THEN n50 WHEN 'm50' THEN m50
    END AS value
FROM requests JOIN {{addressable_entities}} USING (exam_year, entity_id)
