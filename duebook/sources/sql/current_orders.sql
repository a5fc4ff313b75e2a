SELECT DISTINCT ON (order_id) * FROM (FROM loan_orders UNION ALL BY NAME FROM order_feed)
ORDER BY order_id, extracted_at DESC NULLS LAST
