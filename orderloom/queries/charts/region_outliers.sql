SELECT
    order_id, region, product, revenue,
    revenue NOT BETWEEN whisker_low AND whisker_high AS is_outlier,
    is_fraud
FROM {{clean_orders}} JOIN {{region_box_stats}} USING (region)
WHERE is_outlier OR is_fraud
