WITH arrivals AS {{feed_orders}} SELECT * FROM {{cleaned_arrivals SELECT * FROM arrivals}}
