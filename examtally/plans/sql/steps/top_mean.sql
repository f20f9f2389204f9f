SELECT exam_year, school_id, m10, m25, m50 FROM {{school_top_shares}}
