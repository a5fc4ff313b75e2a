-- uses: tidy_customers
SELECT customer_id, proper_city AS before, 'Unknown' AS after
FROM tidy_customers WHERE city IS NULL OR proper_city = 'None'
