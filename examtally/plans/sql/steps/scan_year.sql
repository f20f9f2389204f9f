SELECT * FROM {{load_candidates}} WHERE exam_year = (SELECT max(exam_year) FROM candidate_results)
