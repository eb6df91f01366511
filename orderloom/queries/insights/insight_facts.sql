WITH cleaned AS {{clean_orders}},
products AS (
    SELECT product, {{money_sum revenue}} AS revenue, {{exact_mean discount}} AS discount
    FROM cleaned WHERE product IS NOT NULL GROUP BY product
), regions AS (
    SELECT region, {{money_sum revenue}} AS revenue, count(*) FILTER (is_fraud) AS flagged
    FROM cleaned WHERE region IS NOT NULL GROUP BY region
), shares AS (
    SELECT region, revenue, (SELECT {{money_sum revenue}} FROM cleaned) AS total FROM regions
), hours AS (
    SELECT order_hour, {{money_sum revenue}} AS revenue
    FROM cleaned WHERE order_hour IS NOT NULL GROUP BY order_hour
), months AS (
    SELECT order_month, max(monthname(order_date)) AS name, {{money_sum revenue}} AS revenue
    FROM cleaned WHERE order_month IS NOT NULL GROUP BY order_month
), winners (fact, winner, value) AS (
    (SELECT 'top_product', product, revenue FROM products ORDER BY revenue DESC, product LIMIT 1)
    UNION ALL
    (SELECT 'weakest_product', product, revenue FROM products ORDER BY revenue, product LIMIT 1)
    UNION ALL
    (SELECT 'most_discounted_product', product, discount
     FROM products ORDER BY discount DESC, product LIMIT 1)
    UNION ALL
    (SELECT 'top_region_share', region,
        CASE WHEN total > 0 THEN {{nearest_even revenue / total * 100}} ELSE 0 END
     FROM shares ORDER BY revenue DESC, region LIMIT 1)
    UNION ALL
    (SELECT 'weakest_region', region, revenue FROM regions ORDER BY revenue, region LIMIT 1)
    UNION ALL
    (SELECT 'fraud_hotspot', region, flagged
     FROM regions WHERE flagged > 0 ORDER BY flagged DESC, region LIMIT 1)
    UNION ALL
    (SELECT 'peak_hour', printf('%02d:00', order_hour), revenue
     FROM hours ORDER BY revenue DESC, order_hour LIMIT 1)
    UNION ALL
    (SELECT 'best_month', name, revenue FROM months ORDER BY revenue DESC, order_month LIMIT 1)
), facts AS (
    SELECT unnest([
        'top_product', 'weakest_product', 'most_discounted_product', 'top_region_share',
        'weakest_region', 'fraud_hotspot', 'peak_hour', 'best_month'
    ]) AS fact
)
SELECT fact, winner, value FROM facts LEFT JOIN winners USING (fact)
