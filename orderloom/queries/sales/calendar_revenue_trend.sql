WITH months AS (
    SELECT
        product,
        date_trunc('month', order_date)::DATE AS month_start,
        {{money_sum revenue}} AS revenue
    FROM {{dated_orders}}
    GROUP BY 1, 2
)
SELECT
    months.*,
    coalesce(month_ago.revenue, 0) AS previous_month,
    coalesce(year_ago.revenue, 0) AS previous_year,
    CASE WHEN month_ago.revenue > 0
        THEN 100 * (months.revenue - month_ago.revenue) / month_ago.revenue
    END AS change_pct
FROM months
LEFT JOIN months AS month_ago ON month_ago.product = months.product
    AND month_ago.month_start = months.month_start - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.product = months.product
    AND year_ago.month_start = months.month_start - INTERVAL 12 MONTH
