WITH chosen AS (
    SELECT
        *, present AS graded, present + absent AS enrolled, present AS rate,
        list_position(['RO', 'RO:URBAN', 'RO:RURAL', 'B', 'B:SECTORUL 1', 'B:SECTORUL 2'],
            entity_id) - 1 AS position
    FROM {{addressable_entities}}
),
points AS (
    SELECT
        exam_year, position, entity_id, name,
        CASE
            WHEN point = 'mean' THEN 'mean'
            WHEN point = 'rate' THEN 'attendance'
            WHEN point ^@ 'p' THEN 'distribution'
            ELSE 'top' || point[2:]
        END AS chart,
        point,
        CASE chart
            WHEN 'attendance' THEN (20000 * figure::BIGINT + enrolled) // nullif(2 * enrolled,
                0) * 0.01
            WHEN 'distribution' THEN (20000 * figure::BIGINT + graded) // nullif(2 * graded,
                0) * 0.01
            ELSE figure
        END::DECIMAL(5, 2) AS value
    FROM (UNPIVOT chosen ON COLUMNS('^(mean|rate|[nmp][0-9]+)$') INTO NAME point VALUE figure)
    WHERE position >= 0
)
SELECT
    *,
    rtrim(rtrim(value::VARCHAR, '0'), '.') || if(chart IN ('attendance', 'distribution'), '%', '')
        AS annotation
FROM points
