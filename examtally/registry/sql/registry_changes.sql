WITH later AS {{first_entries}},
earlier AS (SELECT * REPLACE (exam_year + 1 AS exam_year) FROM later),
compared AS (
    SELECT
        exam_year, school_id,
        CASE WHEN e.entry_id IS NULL THEN 'added'
            WHEN l.entry_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        change = 'changed' AND l.school_name IS DISTINCT FROM e.school_name AS renamed,
        change = 'changed'
            AND (l.county, l.locality, l.village) IS DISTINCT FROM (e.county, e.locality, e.village)
                AS moved,
        change = 'changed' AND l.area IS DISTINCT FROM e.area AS area_changed
    FROM later l FULL JOIN earlier e USING (exam_year, school_id)
)
SELECT * FROM compared
WHERE (change <> 'changed' OR renamed OR moved OR area_changed)
    AND exam_year IN (SELECT exam_year FROM later INTERSECT SELECT exam_year FROM earlier)
