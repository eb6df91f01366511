SELECT day(order_date)::INTEGER AS order_day, product, {{money_sum revenue}} AS revenue
FROM {{dated_orders}}
GROUP BY 1, 2
