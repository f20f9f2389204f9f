-- Every paper of every record, for the nation and for the record's county.
SELECT
    exam_year, level, entity_id, unnest(['romanian', 'math', 'native']) AS subject,
    unnest([ri, mi, lmi]) AS initial, unnest([rf, mf, lmf]) AS final
FROM {{scoped_records}}
WHERE level <= 1
