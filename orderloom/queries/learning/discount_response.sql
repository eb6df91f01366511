SELECT
    product,
    count(*) AS order_rows,
    {{exact_mean given_discount}} AS mean_discount,
    regr_slope(qty, given_discount) AS slope,
    regr_intercept(qty, given_discount) AS intercept
FROM {{cleaned_history}}
WHERE product IS NOT NULL AND given_discount IS NOT NULL
GROUP BY product
HAVING count(*) >= 30 AND count(DISTINCT given_discount) >= 2
