WITH traced AS (
    SELECT exam_year, coalesce(group_id, school_id) AS group_id, school_id, grade
    FROM {{load_candidates}} LEFT JOIN {{school_identity_groups}} USING (school_id)
    WHERE school_id IS NOT NULL
),
members AS (
    SELECT * REPLACE (min(school_id) OVER (PARTITION BY exam_year, group_id) AS school_id)
    FROM traced
),
report AS {{member_statistics}}
SELECT
    r.exam_year, r.group_id, r.school_id, p.school_id AS previous_id,
    r.* EXCLUDE (exam_year, group_id, school_id),
    if(r.present > 0 AND p.present > 0, r.mean - p.mean, NULL) AS mean_change
FROM report r LEFT JOIN report p ON p.group_id = r.group_id AND p.exam_year = r.exam_year - 1
