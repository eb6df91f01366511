WITH exported AS (
    SELECT
        product,
        {{money_sum CASE WHEN is_fraud THEN revenue END}} AS fraud_revenue,
        count(*) AS exported_orders
    FROM {{orders_export}}
    GROUP BY product
)
SELECT product, total_revenue, order_count, rank, fraud_revenue, exported_orders
FROM {{product_summary}}
LEFT JOIN {{inventory_priority}} USING (product)
JOIN exported USING (product)
