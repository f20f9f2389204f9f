SELECT DISTINCT
    i.update_id AS initial_id, a.update_id AS appeal_id, exam_year, candidate_id, a.county,
    (epoch_us(a.published_at) - epoch_us(i.published_at)) // 1000000 AS wait_seconds,
    if(a.mev > 0 AND i.mev > 0, a.mev - i.mev, NULL) AS grade_change
FROM result_updates i JOIN result_updates a USING (exam_year, candidate_id)
WHERE i.change_kind = 'initial' AND a.change_kind = 'appeal'
    AND a.published_at BETWEEN i.published_at AND i.published_at + INTERVAL 168 HOUR
