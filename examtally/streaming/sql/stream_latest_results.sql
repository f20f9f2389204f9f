SELECT
    exam_year, candidate_id, update_id, published_at, county, school_id, mev AS grade,
    change_kind IS NOT DISTINCT FROM 'withdrawal' AS is_withdrawn, versions
FROM {{newest_updates}}
JOIN (
    SELECT exam_year, candidate_id, count(DISTINCT update_id) AS versions
    FROM result_updates GROUP BY ALL
) USING (exam_year, candidate_id)
