SELECT
    exam_year, level, entity_id, name,
    unnest([10, 25, 50]) AS percent, unnest([m10, m25, m50]) AS top_mean,
    unnest([n10, n25, n50]) AS cutoff
FROM {{entity_report}}
