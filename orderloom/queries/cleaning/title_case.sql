array_to_string(list_transform(
    regexp_extract_all({{}}, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+|^$'),
    lambda word: CASE
        WHEN word[1] BETWEEN 'ა' AND 'ჿ' THEN word[1] ELSE translate(upper(word[1]), 'ǄǇǊǱ', 'ǅǈǋǲ')
    END || lower(word[2:])
), '')
