SELECT
    order_id,
    count(*) AS order_rows,
    concat_ws(
        ',',
        CASE WHEN count(DISTINCT [product]) > 1 THEN 'product' END,
        CASE WHEN count(DISTINCT [category]) > 1 THEN 'category' END,
        CASE WHEN count(DISTINCT [qty]) > 1 THEN 'qty' END,
        CASE WHEN count(DISTINCT [unit_price]) > 1 THEN 'unit_price' END,
        CASE WHEN count(DISTINCT [discount]) > 1 THEN 'discount' END,
        CASE WHEN count(DISTINCT [region]) > 1 THEN 'region' END,
        CASE WHEN count(DISTINCT [order_date]) > 1 THEN 'order_date' END
    ) AS differing,
    {{money_sum revenue}} AS total_revenue,
    coalesce(sum(round(revenue * 100)) - round(max(revenue) * 100), 0) / 100 AS excess_revenue
FROM {{clean_orders}}
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
