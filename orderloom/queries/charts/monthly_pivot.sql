SELECT product, coalesce(COLUMNS('^m[0-9]+$'), 0)
FROM (SELECT product, 'm' || order_month AS month, revenue FROM {{monthly_revenue}})
PIVOT (max(revenue) FOR month IN (
    'm1', 'm2', 'm3', 'm4', 'm5', 'm6', 'm7', 'm8', 'm9', 'm10', 'm11', 'm12'
))
