-- Every candidate of a known school once for each of their six entities. Of entities that share a
-- key, the one with the longest county gives its name, area, county and lowest school.
WITH matched AS (
    SELECT
        exam_year, school_id, grade, school_name,
        coalesce(county, '') AS c, coalesce(county_name, '') AS n,
        coalesce(area, '') AS a, coalesce(locality, '') AS l
    FROM {{candidates_with_schools}}
),
memberships AS (
    SELECT exam_year, school_id, grade, '' AS c, 0 AS level, 'RO' AS entity_id, 'ROMÂNIA' AS name,
        'GLOBAL' AS area
    FROM matched
    UNION ALL
    SELECT exam_year, school_id, grade, '', 0, 'RO:' || a, 'ROMÂNIA (' || a || ')', a FROM matched
    UNION ALL
    SELECT exam_year, school_id, grade, c, 1, c, n, 'GLOBAL' FROM matched
    UNION ALL
    SELECT exam_year, school_id, grade, c, 1, c || ':' || a, n || ' (' || a || ')', a FROM matched
    UNION ALL
    SELECT exam_year, school_id, grade, c, 2, c || ':' || l, if(c = 'B', l, l || ', ' || c), a
    FROM matched
    UNION ALL
    SELECT exam_year, school_id, grade, '', 3, school_id::VARCHAR, school_name, a FROM matched
)
SELECT
    exam_year, school_id, grade, level, entity_id,
    first_value(name) OVER entity AS name, first_value(area) OVER entity AS area,
    first_value(c) OVER entity AS own_county, first_value(school_id) OVER entity AS own_school
FROM memberships
WINDOW entity AS (PARTITION BY exam_year, level, entity_id ORDER BY length(c) DESC, school_id)
