SELECT
    product,
    count(given_price) AS known_prices,
    count(*) - count(given_price) AS missing_prices,
    max(coalesce(median_price, overall_price)) AS price_fill,
    CASE WHEN count(given_price) > 0 THEN 'product' ELSE 'overall' END AS price_source,
    count(given_discount) AS known_discounts,
    coalesce(max(median_discount), 0) AS discount_fill
FROM {{cleaned_history}}
WHERE product IS NOT NULL
GROUP BY product
