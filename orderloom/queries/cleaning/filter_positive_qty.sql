SELECT * FROM (SELECT * REPLACE ({{read_number qty}} AS qty) FROM raw_orders) WHERE qty > 0
