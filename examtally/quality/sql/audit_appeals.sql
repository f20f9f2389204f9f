SELECT
    record_id, exam_year, candidate_id, county, school_id,
    coalesce(ra, 0) <> coalesce(rf, 0) AS romanian_differs,
    coalesce(ma, 0) <> coalesce(mf, 0) AS math_differs,
    coalesce(lma, 0) <> coalesce(lmf, 0) AS native_differs
FROM candidate_results
WHERE romanian_differs OR math_differs OR native_differs
