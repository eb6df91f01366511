SELECT
    region,
    {{money_sum revenue}} AS total_revenue,
    count(order_id) AS order_count,
    count(*) FILTER (is_fraud) AS fraud_count
FROM {{clean_orders}}
WHERE region IS NOT NULL
GROUP BY region
