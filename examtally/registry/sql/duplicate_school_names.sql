WITH schools AS (
    SELECT
        exam_year, school_id, county, locality,
        lower(regexp_replace(translate(school_name, 'ăâîşșţțĂÂÎŞȘŢȚ', 'aaissttAAISSTT'),
            '[^a-zA-Z0-9]', '', 'g')) AS name,
        regexp_replace(name, '[a-z]', '', 'g') AS digits
    FROM {{first_entries}}
    WHERE name <> ''
)
SELECT exam_year, a.school_id, b.school_id AS other_id, county, locality,
    levenshtein(a.name, b.name)::INT AS distance
FROM schools a JOIN schools b USING (exam_year, county, locality, digits)
WHERE a.school_id < b.school_id AND distance <= 1
