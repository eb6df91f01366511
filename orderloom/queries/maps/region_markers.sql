SELECT
    region, total_revenue, fraud_count, top_product,
    coalesce(lat, 20.5937) AS lat,
    coalesce(lon, 78.9629) AS lon,
    greatest(total_revenue / 500000, 5) AS radius,
    color,
    format(
        '<b>{}</b><br>Total Revenue: ₹{:,}<br>Top Product: {}<br>Fraud Orders: {}',
        region, {{nearest_even total_revenue}}::BIGINT, coalesce(top_product, ''), fraud_count
    ) AS label
FROM {{region_profile}}
JOIN (SELECT region, color FROM {{region_tiers}}) USING (region)
LEFT JOIN region_coords USING (region)
