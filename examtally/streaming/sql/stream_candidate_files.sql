SELECT
    r.exam_year, candidate_id, county, school_id, mev AS grade,
    coalesce(mev > 0, false) AS is_present,
    file_id, fetched_at
FROM {{read_candidate_files}} r JOIN candidate_files USING (file_id)
WHERE candidate_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY r.exam_year, candidate_id ORDER BY fetched_at DESC, file_id DESC, record_no
) = 1
