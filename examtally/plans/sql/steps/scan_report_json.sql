SELECT * FROM {{addressable_entities}}
