WITH centred AS (
    SELECT
        exam_year, level, entity_id, school_id, mev,
        avg(mev) OVER (PARTITION BY exam_year, level, entity_id) AS scope_mean,
        avg(mev) OVER (PARTITION BY exam_year, level, entity_id, school_id) AS school_mean
    FROM {{scoped_records}}
    WHERE mev > 0 AND school_id IS NOT NULL AND level <= 1
)
SELECT
    exam_year, level, entity_id, count(*) AS grades, count(DISTINCT school_id) AS schools,
    var_pop(mev) AS total_variance,
    avg((mev - school_mean) ** 2) AS within_variance,
    avg((school_mean - scope_mean) ** 2) AS between_variance,
    if(min(mev) < max(mev), between_variance / total_variance, NULL) AS between_share
FROM centred
GROUP BY exam_year, level, entity_id
