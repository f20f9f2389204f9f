SELECT
    exam_year, school_id,
    if(round(present * 0.10) = 0, NULL, COLUMNS('^([nm]10)$')) AS '\1',
    if(round(present * 0.25) = 0, NULL, COLUMNS('^([nm]25)$')) AS '\1',
    n50, m50
FROM {{school_top_shares}}
