-- Attendance, mean and top shares of a table "members" that the including statement defines.
-- Its columns other than "grade" form the groups. Grades are ranked one by one.
WITH grouped AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (grade))) AS g,
        if(grade > 0, (grade * 100)::BIGINT, NULL) AS points
    FROM members
),
ranked AS (
    SELECT
        g, points,
        row_number() OVER (PARTITION BY g ORDER BY points DESC NULLS LAST) AS place,
        count(points) OVER (PARTITION BY g) AS n,
        if(place <= greatest(1, round(n * 0.10)), points, NULL) AS top10,
        if(place <= greatest(1, round(n * 0.25)), points, NULL) AS top25,
        if(place <= greatest(1, round(n * 0.50)), points, NULL) AS top50
    FROM grouped
),
in_points AS (
    SELECT
        g, count(points) AS present, count(*) - count(points) AS absent,
        (2 * sum(points) + count(points)) // (2 * count(points)) AS mean,
        min(top10) AS n10, (2 * sum(top10) + count(top10)) // (2 * count(top10)) AS m10,
        min(top25) AS n25, (2 * sum(top25) + count(top25)) // (2 * count(top25)) AS m25,
        min(top50) AS n50, (2 * sum(top50) + count(top50)) // (2 * count(top50)) AS m50
    FROM ranked
    GROUP BY g
)
SELECT
    g.*, present, absent,
    (coalesce(COLUMNS('^(mean|[nm][0-9]+)$'), 0)::BIGINT * 0.01)::DECIMAL(4, 2) AS '\1'
FROM in_points
