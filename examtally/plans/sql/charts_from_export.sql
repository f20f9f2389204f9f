SELECT * FROM {{dashboard_charts}}
