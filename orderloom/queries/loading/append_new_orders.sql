WITH deliveries AS (
    SELECT * FROM order_feed UNION ALL BY NAME SELECT * FROM raw_orders
)
SELECT * EXCLUDE (received_at)
FROM deliveries
QUALIFY feed_id IS NOT NULL AND row_number() OVER (
    PARTITION BY order_id, product, category, qty, unit_price, discount, region, order_date
    ORDER BY received_at NULLS FIRST, feed_id
) = 1
