WITH schools AS (
    SELECT exam_year, coalesce(county, '') AS c, if(area = 'RURAL', 'RURAL', 'URBAN') AS a, absent
    FROM {{load_schools}}
)
SELECT exam_year, level, entity_id, sum(absent)::BIGINT AS absent
FROM (
    SELECT *, unnest([0, 0, 1, 1]) AS level,
        unnest(['RO', 'RO:' || a, c, c || ':' || a]) AS entity_id FROM schools
)
GROUP BY ALL
