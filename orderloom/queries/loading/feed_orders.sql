SELECT * EXCLUDE (feed_id, received_at) FROM order_feed
