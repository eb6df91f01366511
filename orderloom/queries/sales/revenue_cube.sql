SELECT
    coalesce(nullif(concat_ws(
        ',',
        CASE WHEN grouping(product) = 0 THEN 'product' END,
        CASE WHEN grouping(region) = 0 THEN 'region' END,
        CASE WHEN grouping(order_month) = 0 THEN 'order_month' END
    ), ''), 'all') AS level,
    product,
    region,
    order_month,
    {{money_sum revenue}} AS total_revenue,
    count(order_id) AS order_count,
    count(*) FILTER (is_fraud) AS fraud_count
FROM {{clean_orders}}
GROUP BY CUBE (product, region, order_month)
HAVING (grouping(product) = 1 OR product IS NOT NULL)
    AND (grouping(region) = 1 OR region IS NOT NULL)
    AND (grouping(order_month) = 1 OR order_month IS NOT NULL)
