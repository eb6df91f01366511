WITH stocked_orders AS {{clean_orders}}
SELECT rank, product, restock_score FROM {{ranked_stock}}
