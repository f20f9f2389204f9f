SELECT
    exam_year, candidate_id, county, school_id, mev AS grade,
    coalesce(mev > 0, false) AS is_present,
    if(rf <> 0, rf, ri) AS romanian, if(rf <> 0, ri, NULL) AS romanian_initial,
    if(mf <> 0, mf, mi) AS math, if(mf <> 0, mi, NULL) AS math_initial,
    if(lmf <> 0, lmf, lmi) AS native, if(lmf <> 0, lmi, NULL) AS native_initial
FROM {{first_records}}
