SELECT exam_year, level, count(*) AS stored_rows FROM {{entity_directory}} GROUP BY ALL
