-- uses: customer_values, clean_customers
SELECT customer_id, position::INT AS position, full_name, orders, gmv
FROM customer_values JOIN clean_customers USING (customer_id) WHERE position <= 10
