-- Every record of the report as JSON, with its section.
SELECT 'meta' AS section, to_json(line) AS record FROM {{overview}} AS line
UNION ALL SELECT 'product_summary', to_json(line) FROM {{product_summary}} AS line
UNION ALL SELECT 'region_summary', to_json(line) FROM {{region_summary}} AS line
UNION ALL SELECT 'monthly_revenue', to_json(line) FROM {{monthly_revenue}} AS line
UNION ALL SELECT 'daily_revenue', to_json(line) FROM {{daily_revenue}} AS line
UNION ALL SELECT 'heatmap', to_json(line) FROM {{hourly_heatmap}} AS line
UNION ALL SELECT 'fraud_orders', to_json(line) FROM {{fraud_orders}} AS line
UNION ALL SELECT 'inventory_priority', to_json(line) FROM {{inventory_priority}} AS line
UNION ALL SELECT 'orders', to_json(line) FROM {{orders_export}} AS line
UNION ALL SELECT 'ai_insights', json_object('insights', [], 'recommendations', [])
