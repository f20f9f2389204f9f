WITH used AS (SELECT exam_year, school_id, count(*) AS records FROM candidate_results GROUP BY ALL),
listed AS (SELECT DISTINCT exam_year, school_id FROM school_registry),
pairs AS (
    SELECT
        exam_year, o.school_id AS old_id, n.school_id AS new_id, records,
        lpad(old_id::VARCHAR, 10, '0') AS old_text, lpad(new_id::VARCHAR, 10, '0') AS new_text
    FROM (SELECT * FROM listed ANTI JOIN used USING (exam_year, school_id)) o
    JOIN (SELECT * FROM used ANTI JOIN listed USING (exam_year, school_id)) n USING (exam_year)
    WHERE old_id BETWEEN 0 AND 9999999999 AND new_id BETWEEN 0 AND 9999999999
        AND hamming(old_text, new_text) = 1
)
SELECT
    exam_year, old_id, new_id,
    list_filter(range(1, 11), lambda i: old_text[i] <> new_text[i])[1]::INT AS digit_position,
    records,
    count(*) OVER (PARTITION BY exam_year, old_id)
        + count(*) OVER (PARTITION BY exam_year, new_id) = 2 AS is_unambiguous,
    (exam_year, old_id, new_id) IN (
        SELECT (exam_year, old_id, new_id) FROM code_remaps
    ) AS already_listed
FROM pairs
