SELECT * REPLACE ({{read_number replace(unit_price, '₹', '')}} AS unit_price) FROM raw_orders
