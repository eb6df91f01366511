SELECT * FROM {{clean_orders}} WHERE product IS NOT NULL AND order_date IS NOT NULL
