SELECT region, total_revenue, fraud_count, top_product
FROM {{region_summary}} LEFT JOIN {{top_product_by_region}} USING (region)
