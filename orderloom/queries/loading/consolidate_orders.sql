WITH raw_batches AS (
    SELECT 'raw_orders' AS source, * FROM raw_orders
    UNION ALL
    SELECT 'order_csv_lines', * EXCLUDE (file_name, line_no) FROM {{load_orders_csv}}
), typed AS (
    SELECT 'order_json_lines' AS source, * EXCLUDE (message_id, status)
    FROM {{load_orders_json}}
    WHERE status = 'ok'
    UNION ALL BY NAME
    SELECT 'numeric_orders' AS source, * REPLACE (
        CASE WHEN isfinite(qty) THEN qty END AS qty,
        CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
        CASE WHEN isfinite(discount) THEN discount END AS discount
    )
    FROM numeric_orders
), typed_batches AS (
    SELECT 0 AS batch, * FROM {{parsed_batches}}
    UNION ALL BY NAME
    SELECT DISTINCT 0 AS batch, * FROM typed
), stages AS (
    SELECT 'raw_orders' AS source, count(*) AS delivered FROM raw_orders
    UNION ALL SELECT 'order_csv_lines', count(*) FROM order_csv_lines WHERE line_no <> 1
    UNION ALL SELECT 'order_json_lines', count(*) FROM order_json_lines
    UNION ALL SELECT 'numeric_orders', count(*) FROM numeric_orders
    UNION ALL BY NAME SELECT source, true AS usable FROM raw_batches
    UNION ALL BY NAME SELECT source, true AS usable FROM typed
    UNION ALL BY NAME SELECT source, true AS once FROM typed_batches
    UNION ALL BY NAME SELECT source, is_fraud, revenue FROM {{cleaned_batches}}
)
SELECT
    source,
    max(delivered) AS delivered,
    max(delivered) - count(usable) AS unusable,
    count(usable) - count(once) AS duplicates,
    count(once) - count(is_fraud) AS bad_qty,
    count(is_fraud) AS clean_rows,
    count(*) FILTER (is_fraud) AS fraud_count,
    {{money_sum revenue}} AS total_revenue
FROM stages
GROUP BY source
