-- Reads stocked_orders (product, qty, unit_price).
WITH products AS (
    SELECT
        product,
        count(*) AS order_rows,
        {{exact_sum qty}} AS total_qty,
        {{exact_sum unit_price}} / count(unit_price) AS avg_unit_price
    FROM stocked_orders
    WHERE product IS NOT NULL
    GROUP BY product
), scored AS (
    SELECT *, {{nearest_even total_qty / avg_unit_price * 1000000}} / 1000000 AS restock_score
    FROM products
    WHERE avg_unit_price > 0
)
SELECT (row_number() OVER (ORDER BY restock_score, product))::INTEGER AS rank, * FROM scored
