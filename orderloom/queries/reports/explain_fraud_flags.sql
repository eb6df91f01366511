SELECT
    order_id, product, region, qty, unit_price, discount, revenue, mean_revenue, std_revenue, threshold,
    (revenue - mean_revenue) / std_revenue AS deviations
FROM {{orders_export}}, {{revenue_stats}}
WHERE is_fraud
