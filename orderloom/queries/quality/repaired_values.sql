WITH cleaned AS {{cleaned_history}}
SELECT
    order_id, product, order_date,
    'unit_price' AS field,
    price_text AS raw_value,
    CASE WHEN price_text IS NULL THEN 'missing' ELSE 'unreadable' END AS reason,
    unit_price AS new_value,
    CASE WHEN median_price IS NULL THEN 'overall_median' ELSE 'product_median' END AS source
FROM cleaned
WHERE given_price IS NULL
UNION ALL
SELECT
    order_id, product, order_date,
    'discount',
    discount_text,
    CASE
        WHEN discount_text IS NULL THEN 'missing'
        WHEN read_discount > 100 THEN 'above_100'
        ELSE 'unreadable'
    END,
    discount,
    CASE WHEN median_discount IS NULL THEN 'zero' ELSE 'product_median' END
FROM cleaned
WHERE given_discount IS NULL
