SELECT
    * EXCLUDE (feed_id, received_at),
    feed_id,
    received_at,
    min(received_at) OVER same_order AS first_received_at,
    count(DISTINCT feed_id) OVER same_order AS messages,
    coalesce({{read_number qty}} > 0, false) AS active
FROM order_feed
WHERE order_id IS NOT NULL
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (same_order ORDER BY received_at DESC, feed_id DESC) = 1
