WITH raw_batches AS (
    SELECT file_name AS batch, * EXCLUDE (file_name, line_no) FROM {{load_orders_csv}}
), typed_batches AS {{parsed_batches}},
cleaned AS {{cleaned_batches}},
sizes AS (
    SELECT batch, count(*) AS loaded_rows FROM raw_batches GROUP BY batch
), best AS (
    SELECT batch, product AS top_product
    FROM cleaned
    WHERE product IS NOT NULL AND revenue IS NOT NULL
    GROUP BY batch, product
    QUALIFY row_number() OVER (PARTITION BY batch ORDER BY {{money_sum revenue}} DESC, product) = 1
)
SELECT
    batch AS file_name,
    loaded_rows,
    count(qty) AS clean_rows,
    {{money_sum revenue}} AS total_revenue,
    count(qty) FILTER (is_fraud) AS fraud_count,
    top_product,
    count(qty) FILTER (coalesce(unit_price, 0) <= 0) AS bad_prices
FROM sizes
LEFT JOIN cleaned USING (batch)
LEFT JOIN best USING (batch)
GROUP BY batch, loaded_rows, top_product
