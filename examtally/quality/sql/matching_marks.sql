WITH partners AS (
    SELECT
        exam_year, school_id,
        count(*) OVER (PARTITION BY exam_year, school_id) - 1 AS others,
        count(*) OVER (PARTITION BY exam_year, school_id, ri) - 1 AS same_romanian,
        count(*) OVER (PARTITION BY exam_year, school_id, mi) - 1 AS same_math,
        count(*) OVER (PARTITION BY exam_year, school_id, ri, mi) - 1 AS same_both
    FROM {{first_records}}
    WHERE school_id IS NOT NULL AND ri > 0 AND mi > 0
)
SELECT
    exam_year, school_id, count(*) AS candidates, count(*) FILTER (same_both > 0) AS "matched",
    max(same_both) + 1 AS largest_group, sum(same_both) / 2 AS matching_pairs,
    sum(same_romanian) * sum(same_math) / sum(others) / 2 AS expected_pairs
FROM partners
GROUP BY ALL
HAVING largest_group > 1
