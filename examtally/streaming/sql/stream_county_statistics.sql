WITH candidate_results AS (
    SELECT * FROM {{newest_updates}} WHERE change_kind IS DISTINCT FROM 'withdrawal'
),
members AS (
    SELECT exam_year, level, entity_id, mev AS grade FROM {{scoped_records}} WHERE level <= 1
)
SELECT * FROM {{member_statistics}}
