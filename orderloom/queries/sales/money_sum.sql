coalesce(sum(round({{}} * 100)), 0) / 100
