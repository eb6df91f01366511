SELECT
    *,
    (sum(round(revenue * 100)) OVER stacked - round(revenue * 100)) / 100 AS lower_edge,
    sum(round(revenue * 100)) OVER stacked / 100 AS upper_edge
FROM {{monthly_grid}}
WINDOW stacked AS (PARTITION BY order_month ORDER BY product)
