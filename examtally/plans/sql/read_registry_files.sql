WITH lines AS (
    SELECT
        file_id, exam_year,
        regexp_extract_all(array_to_string(string_split(file_text, chr(10))[5:], chr(10)),
            '(?:"[^"]*"|[^"\n])+')
            .list_transform(lambda line: regexp_replace(line, '\r$', ''))
            .list_filter(lambda line: line <> '') AS records
    FROM registry_files
),
records AS (
    SELECT file_id, exam_year, generate_subscripts(records, 1)::INT AS record_no,
        unnest(records) AS record
    FROM lines
),
fields AS (
    SELECT
        *,
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
            .list_transform(lambda text: nullif(if(text ^@ '"', replace(text[2:-2], '""', '"'),
                text), '')) AS f
    FROM records
)
SELECT
    file_id, record_no, exam_year, f[2] AS county, f[3] AS locality, f[8] AS village, f[10] AS area,
    if(regexp_full_match(f[12], ' *[0-9]{1,18} *'), f[12], NULL)::BIGINT AS school_id,
    f[14] AS school_name
FROM fields
