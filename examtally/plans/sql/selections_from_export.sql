SELECT * FROM {{select_entities}}
