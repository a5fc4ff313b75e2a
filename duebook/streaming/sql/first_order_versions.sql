SELECT DISTINCT ON (order_id) * FROM order_feed ORDER BY order_id, extracted_at
