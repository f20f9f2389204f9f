WITH RECURSIVE links AS (
    SELECT old_id AS a, new_id AS b FROM code_remaps
    UNION
    SELECT new_id, old_id FROM code_remaps
    UNION
    SELECT x.school_id, y.school_id
    FROM school_registry x JOIN school_registry y USING (county, locality, school_name, address)
    WHERE '' NOT IN (county, locality, school_name, address) AND x.school_id <> y.school_id
),
codes AS (
    SELECT a AS school_id FROM links
    UNION SELECT school_id FROM school_registry WHERE school_id IS NOT NULL
),
reachable AS (
    SELECT school_id, school_id AS other FROM codes
    UNION
    SELECT school_id, b FROM reachable JOIN links ON a = other
)
SELECT school_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
