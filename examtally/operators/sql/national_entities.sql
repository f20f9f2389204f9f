-- The three national entities of every year.
SELECT
    exam_year, 0 AS level,
    unnest(['RO', 'RO:URBAN', 'RO:RURAL']) AS entity_id,
    unnest(['ROMÂNIA', 'ROMÂNIA (URBAN)', 'ROMÂNIA (RURAL)']) AS name,
    unnest(['GLOBAL', 'URBAN', 'RURAL']) AS area
FROM (SELECT DISTINCT exam_year FROM candidate_results)
