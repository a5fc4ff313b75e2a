SELECT DISTINCT ON (customer_id) * FROM (FROM customers UNION ALL BY NAME FROM customer_feed)
ORDER BY customer_id, extracted_at DESC NULLS LAST
