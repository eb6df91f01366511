CASE WHEN min({{}}) = max({{}}) THEN min({{}}) ELSE {{exact_sum {{}}}} / count({{}}) END
