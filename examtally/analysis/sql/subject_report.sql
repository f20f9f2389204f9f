WITH loaded AS {{load_candidates}},
members AS (
    WITH candidate_results AS (
        UNPIVOT loaded ON romanian, math, native INTO NAME subject VALUE mark
    )
    SELECT exam_year, level, entity_id, subject, mark AS grade FROM {{scoped_records}}
)
SELECT * FROM {{member_statistics}}
