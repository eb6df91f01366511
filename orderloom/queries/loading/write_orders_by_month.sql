SELECT
    coalesce(strftime(order_date, '%Y-%m'), 'undated') AS period,
    count(*) AS row_count,
    {{money_sum revenue}} AS total_revenue,
    count(*) FILTER (is_fraud) AS fraud_count
FROM {{clean_orders}}
GROUP BY 1
