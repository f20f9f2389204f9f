WITH graded AS (SELECT * FROM {{candidates_with_schools}} WHERE grade > 0),
members AS (SELECT exam_year, grade FROM graded)
SELECT
    exam_year, school_id, school_name, count(*) AS present,
    count(*) FILTER (grade >= n10) AS in_top10,
    count(*) FILTER (grade >= n25) AS in_top25,
    count(*) FILTER (grade >= n50) AS in_top50,
    ((20000 * in_top10 + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2) AS top10_share
FROM graded JOIN {{member_statistics}} USING (exam_year)
GROUP BY exam_year, school_id, school_name
