sum(round({{}} * 1000)) / 1000 + sum({{}} - round({{}} * 1000) / 1000)
