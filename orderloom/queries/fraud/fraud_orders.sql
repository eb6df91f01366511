SELECT order_id, product, region, revenue, strftime(order_date, '%Y-%m-%d %H:%M') AS order_date
FROM {{clean_orders}}
WHERE is_fraud
