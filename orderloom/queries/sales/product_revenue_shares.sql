WITH products AS (
    SELECT product, coalesce(sum(round(revenue * 100)), 0) AS cents
    FROM {{clean_orders}}
    WHERE product IS NOT NULL
    GROUP BY product
)
SELECT
    product,
    row_number() OVER best_first AS rank,
    cents / 100 AS total_revenue,
    CASE WHEN sum(cents) OVER () > 0 THEN cents / sum(cents) OVER () END AS share,
    CASE WHEN sum(cents) OVER () > 0 THEN sum(cents) OVER best_first / sum(cents) OVER () END
        AS cumulative_share
FROM products
WINDOW best_first AS (ORDER BY cents DESC, product)
