SELECT
    product,
    coalesce(avg(round(revenue * 100)) FILTER (order_hour BETWEEN 0 AND 8), 0) / 100 AS hours_0_8,
    coalesce(avg(round(revenue * 100)) FILTER (order_hour BETWEEN 9 AND 16), 0) / 100 AS hours_9_16,
    coalesce(avg(round(revenue * 100)) FILTER (order_hour >= 17), 0) / 100 AS hours_17_23
FROM {{dated_orders}}
GROUP BY product
