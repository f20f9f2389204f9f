WITH members AS (SELECT exam_year, level, entity_id, grade FROM {{entity_members}}),
report AS (
    SELECT * EXCLUDE (members)
    FROM {{entity_directory}}
    LEFT JOIN {{member_statistics}} USING (exam_year, level, entity_id)
    LEFT JOIN {{member_buckets}} USING (exam_year, level, entity_id)
)
SELECT
    exam_year, level, entity_id, name, area,
    coalesce(COLUMNS('^(present|absent)$'), 0) AS '\1',
    coalesce(COLUMNS('^(mean|[nm][0-9]+)$'), 0.00) AS '\1',
    coalesce(COLUMNS('^(p[0-9]+)$'), 0) AS '\1'
FROM report
