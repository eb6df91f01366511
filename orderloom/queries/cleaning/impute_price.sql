SELECT
    order_id, product, unit_price,
    CASE
        WHEN given_price IS NOT NULL THEN NULL
        WHEN median_price IS NOT NULL THEN 'product_median'
        ELSE 'overall_median'
    END AS filled_from
FROM {{cleaned_history}}
