WITH checked AS (
    SELECT DISTINCT
        update_id, exam_year, candidate_id, published_at,
        [coalesce(ra, 0), coalesce(ma, 0), coalesce(lma, 0)]
            <> [coalesce(rf, 0), coalesce(mf, 0), coalesce(lmf, 0)] AS appeal_mismatch,
        mev > 0 AND mev < 1 OR mev > 10 AS grade_range,
        s.origin IS NULL AS unknown_school,
        c.county IS NULL AS unknown_county,
        candidate_id IS NULL AS null_key
    FROM result_updates u
    LEFT JOIN {{patch_registry}} s USING (exam_year, school_id)
    LEFT JOIN counties c ON c.county = u.county
    WHERE change_kind IS DISTINCT FROM 'withdrawal'
)
SELECT update_id, rule, exam_year, candidate_id, published_at
FROM checked
UNPIVOT (is_broken FOR rule IN (appeal_mismatch, grade_range, unknown_school, unknown_county,
    null_key))
WHERE is_broken
