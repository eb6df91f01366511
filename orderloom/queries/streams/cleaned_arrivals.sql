WITH arrived AS (
    WITH raw_batches AS {{}}
    SELECT * REPLACE ({{title_case product}} AS product) FROM {{parsed_batches}} WHERE qty > 0
), filled AS (
    SELECT
        order_id, product, category, qty,
        coalesce(unit_price, price_fill, (SELECT max(overall_price) FROM {{cleaned_history}}))
            AS unit_price,
        coalesce(CASE WHEN discount <= 100 THEN discount END, discount_fill, 0) AS discount,
        CASE WHEN region = 'UNKNOWN' THEN 'Other' ELSE region END AS region,
        order_date
    FROM arrived LEFT JOIN {{product_fill_values}} USING (product)
)
SELECT *, {{nearest_even qty * unit_price * (1 - discount / 100) * 100}} / 100 AS revenue
FROM filled
