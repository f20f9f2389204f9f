WITH matched AS (
    SELECT
        exam_year, school_id, coalesce(s.county, '') AS school_county,
        coalesce(c.county, '') AS seat,
        count(*) OVER (PARTITION BY exam_year, school_id, seat) AS seated
    FROM {{load_candidates}} c JOIN {{patch_registry}} s USING (exam_year, school_id)
)
SELECT
    exam_year, school_id, school_county,
    count(*) AS candidates,
    count(*) FILTER (seat <> school_county) AS outside,
    count(DISTINCT seat) AS county_count,
    first(seat ORDER BY seated DESC, seat) AS main_county
FROM matched
GROUP BY ALL
HAVING outside > 0
