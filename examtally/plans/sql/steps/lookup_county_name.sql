SELECT record_id, county, county_name FROM candidate_results LEFT JOIN counties USING (county)
