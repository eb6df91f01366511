SELECT
    row_number() OVER (
        ORDER BY order_id, product, category, region, qty, unit_price, discount,
            revenue, is_fraud, order_month, order_hour
    ) AS position,
    count(*) OVER () AS total,
    *
FROM {{orders_export}}
