WITH headers AS (
    SELECT file_name, coalesce({{csv_fields header}}, []) AS names, data_lines
    FROM (
        SELECT
            file_name,
            max(line) FILTER (line_no = 1) AS header,
            count(*) FILTER (line_no <> 1) AS data_lines
        FROM order_csv_lines
        GROUP BY file_name
    )
), compared AS (
    SELECT
        *,
        list_filter({{required_columns}}, lambda name: NOT list_contains(names, name)) AS missing,
        list_filter(
            list_distinct(names),
            lambda name: name <> '' AND NOT list_contains({{required_columns}}, name)
        ) AS extra
    FROM headers
)
SELECT
    file_name,
    len(missing) = 0 AS accepted,
    coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
    data_lines
FROM compared
