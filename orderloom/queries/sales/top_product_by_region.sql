SELECT region, product AS top_product
FROM {{clean_orders}}
WHERE region IS NOT NULL AND product IS NOT NULL AND revenue IS NOT NULL
GROUP BY region, product
QUALIFY row_number() OVER (PARTITION BY region ORDER BY {{money_sum revenue}} DESC, product) = 1
