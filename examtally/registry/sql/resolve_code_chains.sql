WITH RECURSIVE patches AS {{effective_remaps}},
steps AS (
    SELECT a.exam_year, a.new_id, min(b.exam_year) AS next_year,
        arg_min(b.new_id, b.exam_year) AS next_id
    FROM patches a JOIN patches b ON b.old_id = a.new_id AND b.exam_year > a.exam_year
    GROUP BY ALL
),
walk AS (
    SELECT *, new_id AS final_id, exam_year AS final_year, 1 AS hops FROM patches
    UNION ALL
    SELECT w.exam_year, w.old_id, w.new_id, next_id, next_year, hops + 1
    FROM walk w JOIN steps s ON s.exam_year = w.final_year AND s.new_id = w.final_id
)
SELECT * FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY exam_year, old_id)
