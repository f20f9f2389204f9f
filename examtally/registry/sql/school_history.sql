WITH schools AS {{patch_registry}},
islands AS (
    SELECT
        school_id, county, locality, area, school_type, school_name, exam_year,
        exam_year - row_number() OVER (
            PARTITION BY school_id, county, locality, area, school_type, school_name
                ORDER BY exam_year
        ) AS island
    FROM schools
),
versions AS (
    SELECT * EXCLUDE (exam_year), min(exam_year) AS first_year, max(exam_year) AS last_year
    FROM islands
    GROUP BY ALL
)
SELECT
    school_id, (row_number() OVER (PARTITION BY school_id ORDER BY first_year))::INT AS version,
    first_year, last_year, last_year = max(last_year) OVER () AS is_current,
    county, locality, area, school_type, school_name
FROM versions
