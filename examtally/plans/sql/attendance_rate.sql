SELECT
    exam_year, level, entity_id, name, present, absent,
    ((20001 * present + absent) // nullif(2 * (present + absent), 0) * 0.01)::DECIMAL(5, 2) AS rate,
    rtrim(rtrim(rate::VARCHAR, '0'), '.') || '%' AS label
FROM {{county_report}}
