SELECT
    product,
    total_revenue,
    {{nearest_even units * 100}} / 100 AS total_qty,
    {{nearest_even mean_price * 100}} / 100 AS avg_unit_price,
    fraud_count,
    order_count
FROM (
    SELECT
        product,
        {{money_sum revenue}} AS total_revenue,
        {{exact_sum qty}} AS units,
        {{exact_mean unit_price}} AS mean_price,
        count(*) FILTER (is_fraud) AS fraud_count,
        count(order_id) AS order_count
    FROM {{clean_orders}}
    WHERE product IS NOT NULL
    GROUP BY product
)
