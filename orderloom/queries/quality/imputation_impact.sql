WITH parts AS (
    SELECT
        region,
        CASE
            WHEN given_price IS NULL AND given_discount IS NULL THEN 'both'
            WHEN given_price IS NULL THEN 'price'
            WHEN given_discount IS NULL THEN 'discount'
            ELSE 'none'
        END AS filled,
        count(*) AS order_rows,
        count(*) FILTER (is_fraud) AS fraud_count,
        {{money_sum revenue}} AS revenue
    FROM {{cleaned_history}}
    WHERE region IS NOT NULL
    GROUP BY 1, 2
), totals AS (
    SELECT region, {{money_sum revenue}} AS total FROM parts GROUP BY region
)
SELECT parts.*, CASE WHEN total > 0 THEN revenue / total END AS revenue_share
FROM parts JOIN totals USING (region)
