WITH keyed AS (
    SELECT 'candidate_results' AS source_table, exam_year, candidate_id AS id, county
    FROM candidate_results
    UNION ALL
    SELECT 'school_registry', exam_year, school_id::VARCHAR, county FROM school_registry
),
findings AS (
    SELECT source_table, 'null_key' AS rule, exam_year, id AS value FROM keyed WHERE id IS NULL
    UNION ALL
    SELECT source_table, 'duplicate_key', exam_year, id FROM keyed
    QUALIFY count(id) OVER (PARTITION BY source_table, exam_year, id) > 1
    UNION ALL
    SELECT source_table, 'unknown_county', exam_year, county
    FROM keyed ANTI JOIN counties USING (county)
    UNION ALL
    SELECT 'candidate_results', 'grade_range', exam_year, mev::VARCHAR FROM candidate_results
    WHERE mev > 0 AND mev < 1 OR mev > 10
    UNION ALL
    SELECT 'school_registry', 'bad_area', exam_year, area FROM school_registry
    WHERE coalesce(area, '') NOT IN ('URBAN', 'RURAL')
    UNION ALL
    SELECT 'school_registry', 'reserved_locality', exam_year, locality FROM school_registry
    WHERE locality IN ('URBAN', 'RURAL')
    UNION ALL
    SELECT 'patches', 'code_collision', exam_year, school_id::VARCHAR FROM {{code_claims}}
    WINDOW code AS (PARTITION BY exam_year, school_id)
    QUALIFY count(*) OVER code > 1 AND bool_or(origin <> 'registry') OVER code
)
SELECT source_table, rule, exam_year, coalesce(value, '') AS bad_value, count(*) AS row_count
FROM findings
GROUP BY ALL
