WITH cleaned AS {{clean_orders}},
regions AS (
    SELECT region, count(*) FILTER (is_fraud) AS fraud_count, {{money_sum revenue}} AS revenue
    FROM cleaned GROUP BY region
), products AS (
    SELECT
        region,
        first(product ORDER BY revenue DESC, product) AS top_product,
        first(product ORDER BY revenue, product) AS weakest_product
    FROM (SELECT region, product, {{money_sum revenue}} AS revenue FROM cleaned GROUP BY 1, 2)
    WHERE product IS NOT NULL
    GROUP BY region
), hours AS (
    SELECT region, first(order_hour ORDER BY revenue DESC, order_hour) AS peak_hour
    FROM (SELECT region, order_hour, {{money_sum revenue}} AS revenue FROM cleaned GROUP BY 1, 2)
    WHERE order_hour IS NOT NULL
    GROUP BY region
), months AS (
    SELECT region, first(order_month ORDER BY revenue DESC, order_month) AS best_month
    FROM (SELECT region, order_month, {{money_sum revenue}} AS revenue FROM cleaned GROUP BY 1, 2)
    WHERE order_month IS NOT NULL
    GROUP BY region
)
SELECT
    region, top_product, weakest_product, peak_hour, best_month, fraud_count,
    CASE WHEN total > 0 THEN revenue / total * 100 ELSE 0 END AS revenue_share
FROM (SELECT *, (SELECT {{money_sum revenue}} FROM cleaned) AS total FROM regions)
LEFT JOIN products USING (region)
LEFT JOIN hours USING (region)
LEFT JOIN months USING (region)
WHERE region IS NOT NULL
