WITH base AS {{first_records}}, winners AS {{newest_updates}}
SELECT
    exam_year, candidate_id, county, school_id, mev, ri, ra, rf, mi, ma, mf, lmi, lma, lmf,
    'kept' AS action, NULL::BIGINT AS update_id
FROM base ANTI JOIN winners USING (exam_year, candidate_id)
UNION ALL BY NAME
SELECT
    w.* EXCLUDE (published_at, received_at, change_kind),
    if(base.record_id IS NULL, 'inserted', 'updated') AS action
FROM winners w LEFT JOIN base USING (exam_year, candidate_id)
WHERE change_kind IS DISTINCT FROM 'withdrawal'
