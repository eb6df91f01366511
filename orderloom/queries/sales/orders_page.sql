SELECT position, total, 0::BIGINT AS page_offset, 50 AS page_limit, * EXCLUDE (position, total)
FROM {{numbered_orders}}
WHERE position <= 50
