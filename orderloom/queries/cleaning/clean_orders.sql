SELECT
    order_id, product, category, qty, unit_price, discount, region, order_date,
    revenue, is_fraud, order_month, order_hour
FROM {{cleaned_history}}
