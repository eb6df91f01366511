WITH headers AS (
    SELECT file_name, {{csv_fields line}} AS names FROM order_csv_lines WHERE line_no = 1
), records AS (
    SELECT file_name, line_no, names, {{csv_fields line}} AS fields
    FROM order_csv_lines
    JOIN headers USING (file_name)
    WHERE list_has_all(names, {{required_columns}})
        AND line_no <> 1
        AND len(regexp_extract_all(line, '"')) % 2 = 0
), named AS (
    SELECT
        file_name,
        line_no,
        nullif(fields[list_position(names, 'order_id')], '') AS order_id,
        nullif(fields[list_position(names, 'product')], '') AS product,
        nullif(fields[list_position(names, 'category')], '') AS category,
        nullif(fields[list_position(names, 'qty')], '') AS qty,
        nullif(fields[list_position(names, 'unit_price')], '') AS unit_price,
        nullif(fields[list_position(names, 'discount')], '') AS discount,
        nullif(fields[list_position(names, 'region')], '') AS region,
        nullif(fields[list_position(names, 'order_date')], '') AS date_text,
        try_strptime(date_text, '%Y-%m-%d %H:%M:%S') AS order_date
    FROM records
    WHERE len(fields) = len(names)
)
SELECT * EXCLUDE (date_text)
FROM named
WHERE date_text IS NULL OR strftime(order_date, '%Y-%m-%d %H:%M:%S') = date_text
