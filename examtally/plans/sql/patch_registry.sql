SELECT * EXCLUDE (source_id)
FROM {{code_claims}}
QUALIFY row_number() OVER (
    PARTITION BY exam_year, school_id ORDER BY origin <> 'registry', origin <> 'remapped', source_id
) = 1
