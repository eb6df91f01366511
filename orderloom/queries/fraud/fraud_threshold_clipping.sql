WITH RECURSIVE passes (round_no, revenues, goes_on) AS (
    SELECT 1, coalesce(list(revenue) FILTER (revenue IS NOT NULL), []), true FROM {{clean_orders}}
    UNION ALL
    SELECT round_no + 1, remaining, len(revenues) - len(remaining) > 0.002 * len(revenues)
    FROM (
        SELECT *, list_filter(revenues, lambda revenue: coalesce(revenue <= cut, true)) AS remaining
        FROM (SELECT *, list_avg(revenues) + 3 * list_stddev_samp(revenues) AS cut FROM passes)
    )
    WHERE goes_on AND round_no <= 20
)
SELECT
    round_no,
    len(revenues) AS order_rows,
    list_avg(revenues) AS mean_revenue,
    list_stddev_samp(revenues) AS std_revenue,
    list_avg(revenues) + 3 * list_stddev_samp(revenues) AS threshold,
    len(revenues) - lead(len(revenues)) OVER (ORDER BY round_no) AS flagged
FROM passes
QUALIFY flagged IS NOT NULL
