SELECT order_id, revenue, is_fraud FROM {{clean_orders}}
