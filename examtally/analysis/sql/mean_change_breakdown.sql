WITH loaded AS {{first_records}},
grades AS (
    WITH candidate_results AS (SELECT * FROM loaded WHERE mev > 0)
    SELECT exam_year, level, entity_id, coalesce(school_id::VARCHAR, '') AS school, mev
    FROM {{scoped_records}}
    WHERE level <= 1
),
entities AS (
    SELECT exam_year, level, entity_id, count(*) AS n, avg(mev) AS mean FROM grades GROUP BY ALL
),
schools AS (
    SELECT exam_year, level, entity_id, school, count(*) / min(n) AS weight, avg(mev) AS mean
    FROM grades JOIN entities USING (exam_year, level, entity_id)
    GROUP BY ALL
),
entity_pairs AS (
    SELECT
        exam_year, level, entity_id, a.n AS grades, b.n AS previous_grades,
        a.mean - b.mean AS mean_change, (a.mean + b.mean) / 2 AS baseline
    FROM entities a JOIN (SELECT * REPLACE (exam_year + 1 AS exam_year) FROM entities) b
        USING (exam_year, level, entity_id)
),
school_pairs AS (
    SELECT exam_year, level, entity_id, a.weight AS w1, a.mean AS m1, b.weight AS w0, b.mean AS m0
    FROM schools a FULL JOIN (SELECT * REPLACE (exam_year + 1 AS exam_year) FROM schools) b
        USING (exam_year, level, entity_id, school)
)
SELECT
    exam_year, level, entity_id, grades, previous_grades, mean_change,
    coalesce(sum((w1 + w0) / 2 * (m1 - m0)), 0) AS within_schools,
    coalesce(sum((w1 - w0) * ((m1 + m0) / 2 - baseline)), 0) AS between_schools,
    coalesce(sum(w1 * (m1 - baseline)) FILTER (w0 IS NULL), 0) AS new_schools,
    coalesce(sum(w0 * (baseline - m0)) FILTER (w1 IS NULL), 0) AS gone_schools
FROM school_pairs JOIN entity_pairs USING (exam_year, level, entity_id)
GROUP BY ALL
