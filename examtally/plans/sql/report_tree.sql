WITH homes AS (
    SELECT exam_year, 3 AS level, school_id::VARCHAR AS entity_id,
        first(home ORDER BY members DESC, home) AS home
    FROM (
        SELECT exam_year, school_id, concat(county, ':', locality) AS home, count(*) AS members
        FROM {{candidates_with_schools}} GROUP BY ALL
    )
    GROUP BY ALL
),
nodes AS (
    SELECT
        exam_year, level, entity_id, name, present, mean,
        CASE
            WHEN level = 3 THEN 2
            WHEN level > 0 AND entity_id <> own_county THEN 1
            WHEN level > 0 OR entity_id <> 'RO' THEN 0
        END AS parent_level,
        CASE parent_level WHEN 2 THEN home WHEN 1 THEN own_county WHEN 0 THEN 'RO' END AS parent_id
    FROM {{entity_report}}
    LEFT JOIN (SELECT DISTINCT exam_year, level, entity_id, own_county FROM {{entity_members}})
        USING (exam_year, level, entity_id)
    LEFT JOIN homes USING (exam_year, level, entity_id)
)
SELECT
    n.exam_year, n.level, n.entity_id, n.name, n.parent_level, n.parent_id,
    (
        SELECT count(*) FROM nodes c
        WHERE c.exam_year = n.exam_year AND c.parent_level = n.level AND c.parent_id = n.entity_id
    ) AS children,
    n.present, n.mean,
    if(n.present > 0 AND p.present > 0, n.mean - p.mean, NULL)::DECIMAL(5, 2) AS mean_gap,
    if(n.present > 0 AND n.parent_id IS NOT NULL, rank() OVER siblings, NULL) AS sibling_rank
FROM nodes n
LEFT JOIN nodes p ON p.exam_year = n.exam_year AND p.level = n.parent_level
    AND p.entity_id = n.parent_id
WINDOW siblings AS (
    PARTITION BY n.exam_year, n.parent_level, n.parent_id, n.level ORDER BY n.mean DESC
)
