SELECT
    region,
    date_trunc('hour', order_date) AS hour_start,
    count(order_id) AS order_count,
    {{money_sum revenue}} AS revenue,
    count(*) FILTER (arrivals.revenue > threshold) AS fraud_count
FROM {{judged_arrivals}} AS arrivals
WHERE region IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2
