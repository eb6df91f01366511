WITH parsed AS (
    SELECT message_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS record
    FROM order_json_lines
), judged AS (
    SELECT
        message_id,
        record,
        record ->> 'order_date' AS date_text,
        try_strptime(date_text, '%Y-%m-%dT%H:%M:%S') AS moment,
        CASE
            WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN NOT list_has_all(json_keys(record), {{required_columns}}) THEN 'missing_columns'
            WHEN strftime(moment, '%Y-%m-%dT%H:%M:%S') IS DISTINCT FROM date_text THEN 'bad_date'
            ELSE 'ok'
        END AS status
    FROM parsed
), accepted AS (
    SELECT
        message_id,
        record ->> 'order_id' AS order_id,
        record ->> 'product' AS product,
        record ->> 'category' AS category,
        {{read_number record ->> 'qty'}} AS qty,
        {{read_number replace(record ->> 'unit_price', '₹', '')}} AS unit_price,
        {{read_number record ->> 'discount'}} AS discount,
        record ->> 'region' AS region,
        moment AS order_date
    FROM judged
    WHERE status = 'ok'
)
SELECT message_id, status, accepted.* EXCLUDE (message_id)
FROM judged LEFT JOIN accepted USING (message_id)
