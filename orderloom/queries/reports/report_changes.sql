WITH merged AS (SELECT * EXCLUDE (origin, feed_id) FROM {{upsert_orders}}),
earlier AS {{product_standing}},
later AS (WITH raw_orders AS (SELECT * FROM merged) SELECT * FROM {{product_standing}})
SELECT
    product,
    CASE
        WHEN earlier.fraud_count IS NULL THEN 'new'
        WHEN later.fraud_count IS NULL THEN 'gone'
        WHEN earlier.total_revenue = later.total_revenue
            AND earlier.fraud_count = later.fraud_count THEN 'same'
        ELSE 'changed'
    END AS status,
    earlier.total_revenue AS revenue_before,
    later.total_revenue AS revenue_after,
    earlier.fraud_count AS fraud_before,
    later.fraud_count AS fraud_after,
    earlier.rank AS rank_before,
    later.rank AS rank_after
FROM earlier FULL JOIN later USING (product)
