WITH sales AS (
    SELECT region, category, product, coalesce(sum(round(revenue * 100)), 0) AS cents
    FROM {{clean_orders}}
    WHERE region IS NOT NULL AND category IS NOT NULL AND product IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT
    region,
    category,
    (row_number() OVER (PARTITION BY region, category ORDER BY cents DESC, product))::INTEGER AS rank,
    product,
    cents / 100 AS revenue,
    sum(cents) OVER (PARTITION BY region, category) / 100 AS category_revenue
FROM sales
QUALIFY rank <= 3
