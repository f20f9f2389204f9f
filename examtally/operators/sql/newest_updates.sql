-- The newest update of each candidate and year.
SELECT *
FROM result_updates
WHERE candidate_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY exam_year, candidate_id ORDER BY published_at DESC NULLS LAST, update_id DESC
) = 1
