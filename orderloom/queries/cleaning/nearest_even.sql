CASE WHEN abs({{}}) % 1 = 0.5 THEN 2 * round({{}} / 2) ELSE round({{}}) END
