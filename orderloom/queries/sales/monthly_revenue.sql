SELECT order_month, product, {{money_sum revenue}} AS revenue FROM {{dated_orders}} GROUP BY 1, 2
