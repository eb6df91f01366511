WITH latest AS (
    SELECT * EXCLUDE (origin, feed_id) FROM {{upsert_orders}} WHERE origin <> 'kept'
), final AS (
    SELECT product, qty, revenue FROM {{clean_orders}} ANTI JOIN latest USING (order_id)
    UNION ALL
    SELECT product, qty, revenue FROM {{cleaned_arrivals SELECT * FROM latest}}
), now AS (
    SELECT product, count(*) AS order_rows, {{exact_sum qty}} AS total_qty, sum(round(revenue * 100)) AS cents
    FROM final
    GROUP BY product
), at_start AS (
    SELECT product, sum(round(revenue * 100)) AS first_cents FROM {{clean_orders}} GROUP BY product
)
SELECT
    product,
    coalesce(order_rows, 0) AS order_rows,
    coalesce(total_qty, 0) AS total_qty,
    coalesce(cents, 0) / 100 AS total_revenue,
    (coalesce(cents, 0) - coalesce(first_cents, 0)) / 100 AS revenue_change
FROM now FULL JOIN at_start USING (product)
WHERE product IS NOT NULL
