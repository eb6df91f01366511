SELECT product, total_revenue, fraud_count, rank
FROM {{product_summary}} LEFT JOIN {{inventory_priority}} USING (product)
