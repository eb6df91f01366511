SELECT * FROM {{insight_facts}} WHERE fact = 'weakest_product'
