WITH sections AS (
    SELECT unnest([
        'meta', 'product_summary', 'region_summary', 'monthly_revenue', 'daily_revenue',
        'heatmap', 'fraud_orders', 'inventory_priority', 'ai_insights', 'orders'
    ]) AS section
)
SELECT
    section,
    count(record) AS record_count,
    coalesce(max(array_to_string(list_sort(json_keys(record)), ',')), '') AS fields,
    coalesce(sum(len(list_filter(json_type(record, '$.*'), lambda kind: kind = 'NULL'))), 0)::BIGINT
        AS null_values
FROM sections LEFT JOIN {{report_records}} USING (section)
GROUP BY section
