SELECT order_id, qty, unit_price, discount, revenue FROM {{clean_orders}}
