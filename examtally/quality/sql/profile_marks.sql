SELECT
    exam_year, mark_column,
    count(*) FILTER (mark IS NULL) AS null_marks,
    count(*) FILTER (mark < 0) AS negative_marks,
    count(*) FILTER (mark = 0) AS zero_marks,
    count(*) FILTER (mark BETWEEN 1 AND 10) AS in_range,
    count(*) FILTER (mark > 0 AND mark NOT BETWEEN 1 AND 10) AS out_of_range,
    count(DISTINCT mark) AS distinct_marks,
    min(mark) AS lowest,
    max(mark) AS highest
FROM candidate_results
UNPIVOT INCLUDE NULLS (mark FOR mark_column IN (mev, ri, ra, rf, mi, ma, mf, lmi, lma, lmf))
GROUP BY ALL
