-- The report rows that an id alone finds.
SELECT * FROM {{entity_report}} QUALIFY level = min(level) OVER (PARTITION BY exam_year, entity_id)
