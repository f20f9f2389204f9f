SELECT * FROM {{tag_candidate_area}} WHERE area = 'RURAL'
