SELECT * FROM {{inventory_priority}} WHERE rank <= 10
