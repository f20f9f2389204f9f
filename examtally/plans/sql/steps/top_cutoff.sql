SELECT exam_year, school_id, n10, n25, n50 FROM {{school_top_shares}}
