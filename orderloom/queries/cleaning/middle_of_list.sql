({{}}[(len({{}}) + 1) // 2] + {{}}[len({{}}) // 2 + 1]) / 2
