-- The six entities of every candidate of a known school.
SELECT
    exam_year, candidate_id, unnest([0, 0, 1, 1, 2, 3]) AS level,
    unnest(['RO', 'RO:' || a, c, c || ':' || a, c || ':' || l, school_id::VARCHAR]) AS entity_id
FROM (
    SELECT *, coalesce(county, '') AS c, coalesce(area, '') AS a, coalesce(locality, '') AS l
    FROM {{candidates_with_schools}}
)
