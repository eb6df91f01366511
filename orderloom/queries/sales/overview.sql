WITH cleaned AS {{clean_orders}},
names AS (
    SELECT 'product' AS kind, product AS name FROM cleaned UNION SELECT 'region', region FROM cleaned
)
SELECT
    'total' AS kind,
    0::BIGINT AS position,
    NULL::VARCHAR AS name,
    count(*) AS total_orders,
    {{money_sum revenue}} AS total_revenue,
    count(*) FILTER (is_fraud) AS total_fraud
FROM cleaned
UNION ALL
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY name), name, NULL, NULL, NULL
FROM names
WHERE name IS NOT NULL
