SELECT
    (position + 49) // 50 AS page_no,
    count(*)::INTEGER AS row_count,
    first(order_id ORDER BY position) AS first_order_id,
    last(order_id ORDER BY position) AS last_order_id,
    {{money_sum revenue}} AS revenue
FROM {{numbered_orders}}
GROUP BY 1
