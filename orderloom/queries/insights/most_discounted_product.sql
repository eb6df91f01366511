SELECT * FROM {{insight_facts}} WHERE fact = 'most_discounted_product'
