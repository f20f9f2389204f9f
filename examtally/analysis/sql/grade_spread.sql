SELECT
    exam_year, level, entity_id, count(*) AS grades, min(mev) AS lowest,
    quantile_cont(mev::DOUBLE, 0.25) AS q1,
    quantile_cont(mev::DOUBLE, 0.5) AS median,
    quantile_cont(mev::DOUBLE, 0.75) AS q3,
    max(mev) AS highest,
    first(mev ORDER BY ties DESC, mev DESC) AS mode,
    stddev_samp(mev) AS std_dev
FROM (
    SELECT *, count(*) OVER (PARTITION BY exam_year, level, entity_id, mev) AS ties
    FROM {{scoped_records}}
    WHERE mev > 0
)
GROUP BY ALL
