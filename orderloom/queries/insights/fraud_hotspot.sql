SELECT * FROM {{insight_facts}} WHERE fact = 'fraud_hotspot'
