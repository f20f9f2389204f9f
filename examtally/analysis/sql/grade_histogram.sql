WITH members AS (
    SELECT
        exam_year, unnest([0, 0, 1, 1]) AS level,
        unnest(['RO', 'RO:' || area, coalesce(county, ''), coalesce(county, '') || ':' || area])
            AS entity_id,
        (floor(grade * 2) * 5)::INT AS bucket
    FROM {{tag_candidate_area}}
    WHERE grade > 0
)
SELECT *, count(*) AS grades FROM members GROUP BY ALL
