SELECT
    order_id, product, discount,
    CASE
        WHEN given_discount IS NOT NULL THEN NULL
        WHEN median_discount IS NOT NULL THEN 'product_median'
        ELSE 'zero'
    END AS filled_from
FROM {{cleaned_history}}
