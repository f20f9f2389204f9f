SELECT
    exam_year, level, entity_id, subject, count(*) AS papers, count(change) AS appeals,
    count(*) FILTER (change > 0) AS raised,
    count(*) FILTER (change < 0) AS lowered,
    count(*) FILTER (change = 0) AS unchanged,
    coalesce(sum(change), 0)::DECIMAL(18, 2) AS total_change,
    min(change) AS min_change, max(change) AS max_change
FROM (
    SELECT *, if(final > 0, final - initial, NULL) AS change
    FROM {{scoped_papers}} WHERE initial > 0
)
GROUP BY ALL
