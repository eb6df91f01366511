WITH raw_batches AS (SELECT 0 AS batch, * FROM raw_orders),
typed_batches AS {{parsed_batches}}
SELECT * FROM {{cleaned_batches}}
