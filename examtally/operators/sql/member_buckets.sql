-- The 19 bucket counts per entity of a table "members" that the including statement defines.
SELECT * FROM (
    SELECT exam_year, level, entity_id, 'p' || (floor(grade * 2) * 5)::INT AS bucket FROM members
)
PIVOT (count(*) FOR bucket IN (
    'p100', 'p95', 'p90', 'p85', 'p80', 'p75', 'p70', 'p65', 'p60', 'p55',
    'p50', 'p45', 'p40', 'p35', 'p30', 'p25', 'p20', 'p15', 'p10'
))
