list_transform(
    [TRY_CAST(regexp_extract(
        {{}},
        '^[\s\v\x85\pZ]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\v\x85\pZ]*$',
        1
    ) AS DOUBLE)],
    lambda parsed: CASE WHEN isfinite(parsed) THEN parsed END
)[1]
