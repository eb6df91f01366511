SELECT 'meta' AS section, count(*) AS row_count, {{money_sum total_revenue}} AS revenue_sum
FROM {{overview}}
UNION ALL SELECT 'product_summary', count(*), {{money_sum total_revenue}} FROM {{product_summary}}
UNION ALL SELECT 'region_summary', count(*), {{money_sum total_revenue}} FROM {{region_summary}}
UNION ALL SELECT 'monthly_revenue', count(*), {{money_sum revenue}} FROM {{monthly_revenue}}
UNION ALL SELECT 'daily_revenue', count(*), {{money_sum revenue}} FROM {{daily_revenue}}
UNION ALL SELECT 'heatmap', count(*), NULL FROM {{hourly_heatmap}}
UNION ALL SELECT 'fraud_orders', count(*), {{money_sum revenue}} FROM {{fraud_orders}}
UNION ALL SELECT 'inventory_priority', count(*), NULL FROM {{inventory_priority}}
UNION ALL SELECT 'ai_insights', 1, NULL
UNION ALL SELECT 'orders', count(*), {{money_sum revenue}} FROM {{orders_export}}
UNION ALL SELECT 'monthly_stack', count(*), {{money_sum revenue}} FROM {{monthly_stack}}
UNION ALL SELECT 'region_box_stats', count(*), NULL FROM {{region_box_stats}}
UNION ALL SELECT 'region_outliers', count(*), {{money_sum revenue}} FROM {{region_outliers}}
UNION ALL SELECT 'heatmap_hot_cells', count(*), NULL FROM {{heatmap_hot_cells}}
UNION ALL SELECT 'regional_map', count(*), {{money_sum total_revenue}} FROM {{region_summary}}
UNION ALL SELECT 'order_points', count(*), {{money_sum revenue}} FROM {{clean_orders}}
