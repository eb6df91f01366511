WITH cells AS (
    SELECT
        product,
        unnest(['0–8', '9–16', '17–23']) AS hour_bin,
        unnest([hours_0_8, hours_9_16, hours_17_23]) AS mean_revenue
    FROM {{heatmap_pivot}}
)
SELECT
    *,
    mean_revenue > 0.6 * max(mean_revenue) OVER () AS is_hot,
    replace('₹' || printf('%.1f', mean_revenue / 1000) || 'K', '₹-0.0K', '₹0.0K') AS label
FROM cells
