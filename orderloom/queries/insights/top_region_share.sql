SELECT * FROM {{insight_facts}} WHERE fact = 'top_region_share'
