SELECT
    count(*) AS total_orders,
    {{money_sum revenue}} AS total_revenue,
    count(*) FILTER (is_fraud) AS total_fraud,
    count(*) AS order_records,
    count(*) FILTER (is_fraud) AS fraud_records
FROM {{clean_orders}}
