WITH loaded AS {{first_records}},
papers AS (WITH candidate_results AS (SELECT * FROM loaded) SELECT * FROM {{scoped_papers}}),
weighted AS (
    SELECT *, CASE WHEN initial < 4.5 THEN 1 WHEN initial < 5 THEN -3
        WHEN initial < 5.5 THEN 3 ELSE -1 END AS weight
    FROM papers
    WHERE initial >= 4 AND initial < 6
)
SELECT
    exam_year, level, entity_id, subject,
    count(*) FILTER (weight = 1) AS well_below, count(*) FILTER (weight = -3) AS just_below,
    count(*) FILTER (weight = 3) AS just_above, count(*) FILTER (weight = -1) AS well_above,
    sum(weight) / 6 AS lifted, sum(weight) / sqrt(sum(weight * weight)) AS z
FROM weighted
GROUP BY ALL
