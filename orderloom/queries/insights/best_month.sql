SELECT * FROM {{insight_facts}} WHERE fact = 'best_month'
