SELECT
    count(*) AS order_rows,
    {{exact_mean revenue}} AS mean_revenue,
    stddev_samp(revenue) AS std_revenue,
    mean_revenue + 3 * std_revenue AS threshold,
    count(*) FILTER (is_fraud) AS fraud_count
FROM {{clean_orders}}
