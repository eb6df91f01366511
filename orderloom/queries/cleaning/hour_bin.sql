SELECT order_id, order_date, {{time_of_day hour(order_date)}} AS hour_bin FROM raw_orders
