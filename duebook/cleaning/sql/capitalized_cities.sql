-- uses: tidy_customers
SELECT customer_id, city AS before, proper_city AS after FROM tidy_customers WHERE before <> after
