WITH latest AS (
    SELECT *
    FROM order_feed
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT
    * EXCLUDE (feed_id, received_at),
    CASE WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'updated' ELSE 'inserted' END
        AS origin,
    feed_id
FROM latest
UNION ALL
SELECT DISTINCT *, 'kept', NULL FROM raw_orders ANTI JOIN latest USING (order_id)
