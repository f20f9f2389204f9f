SELECT
    entry_id, exam_year, county,
    if(locality ^@ 'BUCUREŞTI', locality[11:], locality) AS locality,
    if(e.locality ^@ 'BUCUREŞTI', e.locality[11:], village) AS village
FROM school_registry e
