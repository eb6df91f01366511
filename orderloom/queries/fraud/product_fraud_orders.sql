SELECT
    order_id, product, region, revenue,
    avg(revenue) OVER same_product + 3 * stddev_samp(revenue) OVER same_product AS threshold,
    is_fraud
FROM {{clean_orders}}
WHERE product IS NOT NULL
WINDOW same_product AS (PARTITION BY product)
QUALIFY revenue > threshold AND revenue > min(revenue) OVER same_product
