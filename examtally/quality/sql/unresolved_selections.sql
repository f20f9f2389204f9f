WITH known AS (SELECT DISTINCT exam_year, entity_id FROM {{entity_directory}}),
requests AS (
    SELECT exam_year, entity_id, count(DISTINCT selection_id) AS selections
    FROM (SELECT selection_id, exam_year, unnest(entity_ids) AS entity_id FROM chart_selections)
    WHERE entity_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    r.*,
    (
        SELECT k.entity_id FROM known k
        WHERE k.exam_year = r.exam_year
            AND k.entity_id = regexp_replace(upper(trim(r.entity_id, ' ')), '^0+([0-9]+)$', '\1')
    ) AS suggested_id,
    (
        SELECT max(k.exam_year) FROM known k
        WHERE k.exam_year < r.exam_year AND k.entity_id = r.entity_id
    ) AS last_reported_year
FROM requests r ANTI JOIN known USING (exam_year, entity_id)
