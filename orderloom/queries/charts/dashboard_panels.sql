SELECT 'monthly' AS panel, product AS item, 'M' || order_month AS measure, revenue AS value
FROM {{monthly_grid}}
UNION ALL
SELECT
    'regions',
    region,
    unnest(['q1', 'median', 'q3', 'whisker_low', 'whisker_high', 'fraud_count']),
    unnest([q1, median, q3, whisker_low, whisker_high, fraud_count])
FROM {{region_box_stats}} JOIN {{region_summary}} USING (region)
UNION ALL
SELECT 'heatmap', product, hour_bin, mean_revenue FROM {{heatmap_hot_cells}}
