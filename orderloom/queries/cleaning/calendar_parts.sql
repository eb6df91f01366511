SELECT
    order_id,
    order_date,
    month(order_date)::INTEGER AS order_month,
    hour(order_date)::INTEGER AS order_hour,
    day(order_date)::INTEGER AS order_day
FROM raw_orders
