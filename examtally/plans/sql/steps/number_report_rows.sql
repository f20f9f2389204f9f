SELECT
    *,
    (row_number() OVER (
        PARTITION BY exam_year
        ORDER BY level, regexp_replace(entity_id, ':(URBAN|RURAL)$', ''), entity_id LIKE '%:RURAL',
        entity_id
    ))::INT AS row_id
FROM {{absentee_totals}}
