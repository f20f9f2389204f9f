WITH delivered AS (
    SELECT
        exam_year, county, file_id, len(records) AS size,
        file_id > min(file_id) OVER (PARTITION BY exam_year, county, file_text) AS is_repeat
    FROM {{county_files}}
)
SELECT
    exam_year, county,
    count(file_id) AS files,
    count(file_id) - count(size) AS unreadable_files,
    count(size) FILTER (is_repeat) AS repeated_files,
    coalesce(sum(size) FILTER (NOT is_repeat), 0)::BIGINT AS records,
    CASE
        WHEN files = 0 THEN 'missing'
        WHEN unreadable_files > 0 THEN 'damaged'
        WHEN records = 0 THEN 'empty'
        ELSE 'complete'
    END AS status
FROM (
    SELECT unnest((SELECT list(DISTINCT exam_year) FROM candidate_files)) AS exam_year, county
    FROM counties
)
LEFT JOIN delivered USING (exam_year, county)
GROUP BY exam_year, county
