SELECT region, total_revenue, fraud_count, point_count, top_product, lat, lon, radius, color, label
FROM {{region_markers}}
JOIN (SELECT region, count(*) AS point_count FROM {{clean_orders}} GROUP BY region) USING (region)
