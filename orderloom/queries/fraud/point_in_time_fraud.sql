WITH judged AS (
    SELECT
        order_date::DATE AS check_date,
        revenue,
        is_fraud,
        count(*) OVER earlier_days AS history_rows,
        avg(round(revenue * 100)) OVER earlier_days / 100
            + 3 * stddev_samp(revenue) OVER earlier_days AS threshold
    FROM {{clean_orders}}
    WHERE order_date IS NOT NULL
    WINDOW earlier_days AS (
        ORDER BY order_date::DATE RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT
    check_date,
    count(*) AS order_rows,
    max(history_rows) AS history_rows,
    max(threshold) AS threshold,
    count(*) FILTER (revenue > judged.threshold) AS flagged,
    count(*) FILTER (is_fraud) AS flagged_overall
FROM judged
GROUP BY check_date
