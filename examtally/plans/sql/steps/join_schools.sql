SELECT * EXCLUDE (county_name) FROM {{candidates_with_schools}}
