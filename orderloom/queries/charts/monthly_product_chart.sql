WITH dated AS {{dated_orders}}, best AS (
    SELECT product FROM dated GROUP BY product ORDER BY {{money_sum revenue}} DESC, product LIMIT 5
), chosen AS (
    SELECT list(product ORDER BY product) AS shown FROM best
)
SELECT
    order_month,
    'M' || order_month AS month_label,
    shown[1] AS product_1, shown[2] AS product_2, shown[3] AS product_3,
    shown[4] AS product_4, shown[5] AS product_5,
    {{money_sum if(product = shown[1], revenue, 0)}} AS revenue_1,
    {{money_sum if(product = shown[2], revenue, 0)}} AS revenue_2,
    {{money_sum if(product = shown[3], revenue, 0)}} AS revenue_3,
    {{money_sum if(product = shown[4], revenue, 0)}} AS revenue_4,
    {{money_sum if(product = shown[5], revenue, 0)}} AS revenue_5,
    {{money_sum if(list_contains(shown, product), 0, revenue)}} AS other_revenue,
    {{money_sum revenue}} AS total_revenue,
    replace('₹' || printf('%.1f', total_revenue / 1000000) || 'M', '₹-0.0M', '₹0.0M') AS total_label
FROM dated, chosen
GROUP BY order_month, shown
