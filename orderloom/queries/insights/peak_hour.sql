SELECT * FROM {{insight_facts}} WHERE fact = 'peak_hour'
