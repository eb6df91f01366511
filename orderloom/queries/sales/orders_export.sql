SELECT
    order_id, product, category, region,
    {{nearest_even qty * 100}} / 100 AS qty,
    {{nearest_even unit_price * 100}} / 100 AS unit_price,
    {{nearest_even discount * 100}} / 100 AS discount,
    revenue, is_fraud, order_month, order_hour
FROM {{clean_orders}}
