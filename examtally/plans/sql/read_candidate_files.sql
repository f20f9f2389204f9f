WITH records AS (
    SELECT file_id, generate_subscripts(records, 1)::INT AS record_no, exam_year,
        unnest(records) AS r
    FROM {{county_files}}
),
texts AS (
    SELECT
        file_id, record_no, exam_year, r ->> 'name' AS candidate_id, r ->> 'county' AS county,
        r ->> 'schoolCode' AS code, r ->> 'mev' AS mev,
        r ->> 'ri' AS ri, r ->> 'ra' AS ra, r ->> 'rf' AS rf,
        r ->> 'mi' AS mi, r ->> 'ma' AS ma, r ->> 'mf' AS mf,
        r ->> 'lmi' AS lmi, r ->> 'lma' AS lma, r ->> 'lmf' AS lmf
    FROM records
)
SELECT
    file_id, record_no, exam_year, candidate_id, county,
    if(regexp_full_match(code, '[0-9]{1,18}'), code, NULL)::BIGINT AS school_id,
    try_cast(COLUMNS('^(mev|(?:r|m|lm)[iaf])$') AS DECIMAL(4, 2)) AS '\1'
FROM texts
