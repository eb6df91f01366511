['order_id', 'product', 'category', 'qty', 'unit_price', 'discount', 'region', 'order_date']
