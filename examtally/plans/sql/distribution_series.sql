SELECT
    exam_year, level, entity_id, name,
    field[2:]::INT AS bucket,
    (100 - bucket) // 5 AS position,
    if(bucket = 100, '10', printf('%g - %.2f', bucket / 10, bucket / 10 + 0.49)) AS range_label,
    grades,
    ((20000 * grades + present) // nullif(2 * present, 0) * 0.01)::DECIMAL(5, 2) AS share,
    rtrim(rtrim(share::VARCHAR, '0'), '.') || '%' AS share_label
FROM (UNPIVOT {{entity_report}} ON COLUMNS('^p[0-9]+$') INTO NAME field VALUE grades)
