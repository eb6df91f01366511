WITH numbered AS {{numbered_orders}}, requests AS (
    SELECT
        unnest(['middle', 'last', 'beyond']) AS request,
        unnest([count(*) // 2 + 7, greatest(count(*) - 20, 0), count(*)]) AS page_offset,
        unnest([100, 50, 50]) AS page_limit
    FROM numbered
)
SELECT request, position, total, page_offset, page_limit, numbered.* EXCLUDE (position, total)
FROM requests JOIN numbered ON position BETWEEN page_offset + 1 AND page_offset + page_limit
