-- Reads raw_batches (batch and the order columns); gives its distinct rows with typed numbers.
SELECT
    * REPLACE (
        {{read_number qty}} AS qty,
        {{read_number replace(unit_price, '₹', '')}} AS unit_price,
        {{read_number discount}} AS discount
    ),
    unit_price AS price_text,
    discount AS discount_text
FROM (SELECT DISTINCT * FROM raw_batches)
