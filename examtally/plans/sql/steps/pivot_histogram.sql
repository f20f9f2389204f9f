WITH loaded AS {{load_candidates}},
members AS (
    WITH candidate_results AS (SELECT * FROM loaded WHERE is_present)
    SELECT * FROM {{scoped_records}}
)
SELECT * FROM {{member_buckets}}
