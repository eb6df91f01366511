-- Every product paired with every month in which anything was sold.
WITH sales AS {{monthly_revenue}},
grid AS (
    SELECT unnest((SELECT list(DISTINCT order_month) FROM sales)) AS order_month, product
    FROM (SELECT DISTINCT product FROM sales)
)
SELECT order_month, product, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN sales USING (order_month, product)
