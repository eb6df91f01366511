WITH stocked_orders AS (
    SELECT product, qty, unit_price FROM {{clean_orders}}
    UNION ALL
    SELECT product, qty, unit_price FROM {{stream_clean_orders}}
)
SELECT rank, product, restock_score, order_rows, total_qty FROM {{ranked_stock}}
