WITH products AS (
    SELECT
        region,
        product,
        {{exact_sum qty}} AS units,
        {{exact_sum unit_price}} / count(unit_price) AS mean_price
    FROM {{clean_orders}}
    WHERE region IS NOT NULL AND product IS NOT NULL
    GROUP BY region, product
), scored AS (
    SELECT *, {{nearest_even units / mean_price * 1000000}} / 1000000 AS restock_score
    FROM products
    WHERE mean_price > 0
)
SELECT
    region,
    (row_number() OVER (PARTITION BY region ORDER BY restock_score, product))::INTEGER AS rank,
    product,
    restock_score
FROM scored
QUALIFY rank <= 10
