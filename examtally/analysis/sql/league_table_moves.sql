WITH banded AS (
    SELECT
        exam_year, school_id,
        ((national_rank - 1) * 5 // count(*) OVER (PARTITION BY exam_year) + 1)::INT AS band
    FROM {{school_ranking}}
),
moves AS (
    SELECT
        a.exam_year, b.band AS from_band, a.band AS to_band,
        count(*) OVER (PARTITION BY a.exam_year, b.band) AS n
    FROM banded a JOIN banded b ON b.school_id = a.school_id AND b.exam_year = a.exam_year - 1
)
SELECT
    exam_year, from_band, to_band, count(*) AS schools,
    ((20000 * schools + n) // (2 * n) * 0.01)::DECIMAL(5, 2) AS share
FROM moves
GROUP BY exam_year, from_band, to_band, n
