SELECT exam_year, count(DISTINCT entity_id) AS entities FROM {{entity_directory}} GROUP BY ALL
