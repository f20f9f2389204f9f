WITH years AS (SELECT exam_year FROM candidate_results UNION SELECT exam_year FROM candidate_files),
required AS (WITH candidate_results AS (SELECT * FROM years) SELECT * FROM {{national_entities}})
SELECT exam_year, level, entity_id, coalesce(present, 0) AS present, coalesce(absent, 0) AS absent
FROM {{rollup_attendance}} FULL JOIN required USING (exam_year, level, entity_id)
