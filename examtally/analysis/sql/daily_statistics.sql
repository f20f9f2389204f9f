WITH updates AS (
    SELECT *, make_timestamp(epoch_us(published_at))::DATE AS published_on FROM result_updates
),
days AS (SELECT DISTINCT exam_year, published_on AS day FROM updates WHERE day IS NOT NULL),
versions AS (
    SELECT * FROM {{first_records}}
    UNION ALL BY NAME
    SELECT * FROM updates WHERE candidate_id IS NOT NULL
),
standing AS (
    SELECT exam_year, day, county, school_id, mev, change_kind
    FROM versions JOIN days USING (exam_year)
    WHERE published_on IS NULL OR published_on <= day
    QUALIFY row_number() OVER (
        PARTITION BY exam_year, day, candidate_id
        ORDER BY published_at DESC NULLS LAST, update_id DESC NULLS LAST
    ) = 1
),
members AS (
    WITH candidate_results AS (
        SELECT * FROM standing WHERE change_kind IS DISTINCT FROM 'withdrawal'
    )
    SELECT exam_year, level, entity_id, day, mev AS grade FROM {{scoped_records}} WHERE level <= 1
)
SELECT * FROM {{member_statistics}}
