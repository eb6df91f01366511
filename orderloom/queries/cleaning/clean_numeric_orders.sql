WITH typed_batches AS (
    SELECT DISTINCT 0 AS batch, * REPLACE (
        CASE WHEN isfinite(qty) THEN qty END AS qty,
        CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
        CASE WHEN isfinite(discount) THEN discount END AS discount
    )
    FROM numeric_orders
)
SELECT
    order_id, product, category, qty, unit_price, discount, region, order_date,
    revenue, is_fraud, order_month, order_hour, channel, note
FROM {{cleaned_batches}}
