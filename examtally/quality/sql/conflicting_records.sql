-- Wrapping a value in a list makes null count as a value of its own.
SELECT
    exam_year, candidate_id, count(*) AS records, min(record_id) AS loaded_record_id,
    first(mev ORDER BY record_id) AS loaded_grade, last(mev ORDER BY record_id) AS last_grade,
    concat_ws(
        ',',
        if(count(DISTINCT [county]) > 1, 'county', NULL),
        if(count(DISTINCT [school_id]) > 1, 'school_id', NULL),
        if(count(DISTINCT [mev]) > 1, 'mev', NULL),
        if(count(DISTINCT [ri]) > 1, 'ri', NULL),
        if(count(DISTINCT [ra]) > 1, 'ra', NULL),
        if(count(DISTINCT [rf]) > 1, 'rf', NULL),
        if(count(DISTINCT [mi]) > 1, 'mi', NULL),
        if(count(DISTINCT [ma]) > 1, 'ma', NULL),
        if(count(DISTINCT [mf]) > 1, 'mf', NULL),
        if(count(DISTINCT [lmi]) > 1, 'lmi', NULL),
        if(count(DISTINCT [lma]) > 1, 'lma', NULL),
        if(count(DISTINCT [lmf]) > 1, 'lmf', NULL)
    ) AS differing_fields
FROM candidate_results
WHERE candidate_id IS NOT NULL
GROUP BY exam_year, candidate_id
HAVING differing_fields <> ''
