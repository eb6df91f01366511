SELECT
    region,
    total_revenue,
    CASE
        WHEN cents <= quantile_cont(cents, 0.25) OVER () THEN 'green'
        WHEN cents >= quantile_cont(cents, 0.75) OVER () THEN 'red'
        ELSE 'orange'
    END AS color
FROM (SELECT *, round(total_revenue * 100) AS cents FROM {{region_summary}})
