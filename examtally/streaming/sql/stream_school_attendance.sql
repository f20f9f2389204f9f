SELECT
    exam_year, school_id, school_name,
    count(*) FILTER (mev > 0) AS present, count(*) FILTER (coalesce(mev, 0) <= 0) AS absent
FROM {{merge_result_updates}} JOIN {{patch_registry}} USING (exam_year, school_id)
GROUP BY ALL
