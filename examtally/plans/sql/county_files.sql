-- The files that are named after a county, with their records if they are readable.
WITH parsed AS (
    SELECT f.*, c.county, if(json_valid(file_text), file_text, NULL)::JSON AS document
    FROM candidate_files f
    JOIN counties c ON f.file_name = lower(c.county) || '-candidate.json'
)
SELECT
    *,
    CASE
        WHEN json_type(document) = 'ARRAY'
            AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
        THEN json_extract(document, '$[*]')
    END AS records
FROM parsed
