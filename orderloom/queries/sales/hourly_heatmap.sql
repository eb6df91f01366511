SELECT product, hour_bin, {{nearest_even mean_revenue * 100}} / 100 AS revenue
FROM (
    SELECT product, {{time_of_day order_hour}} AS hour_bin, {{exact_mean revenue}} AS mean_revenue
    FROM {{dated_orders}}
    GROUP BY 1, 2
)
