WITH verdicts AS (
    SELECT order_id, last(confirmed ORDER BY reviewed_at, review_id) AS label
    FROM fraud_reviews
    WHERE confirmed IS NOT NULL
    GROUP BY order_id
)
SELECT * FROM {{clean_orders}} LEFT JOIN verdicts USING (order_id)
