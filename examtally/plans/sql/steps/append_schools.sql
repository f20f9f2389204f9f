SELECT exam_year, school_id, school_name, 'registry' AS origin FROM school_registry
UNION ALL
SELECT exam_year, school_id, school_name, 'added' FROM extra_schools
