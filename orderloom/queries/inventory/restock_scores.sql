WITH stocked_orders AS {{clean_orders}}
SELECT product, total_qty, avg_unit_price, restock_score FROM {{ranked_stock}}
