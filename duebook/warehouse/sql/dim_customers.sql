SELECT customer_id, full_name, city, credit_limit FROM customers
