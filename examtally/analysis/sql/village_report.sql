WITH matched AS (
    SELECT
        exam_year, coalesce(s.county, '') AS county, coalesce(locality, '') AS locality,
        coalesce(village, '') AS village, school_id,
        if(is_present, (grade * 100)::BIGINT, NULL) AS points
    FROM {{load_candidates}} c JOIN {{patch_registry}} s USING (exam_year, school_id)
),
means AS (
    SELECT
        exam_year, county, locality, village,
        count(DISTINCT school_id) AS schools, count(points) AS present,
        count(*) - count(points) AS absent,
        ((2 * sum(points)::BIGINT + present) // (2 * present) * 0.01)::DECIMAL(4, 2) AS mean
    FROM matched
    GROUP BY exam_year, county, locality, ROLLUP (village)
)
SELECT v.*, l.mean AS locality_mean, v.mean - l.mean AS gap
FROM means v JOIN means l USING (exam_year, county, locality)
WHERE v.village IS NOT NULL AND l.village IS NULL
