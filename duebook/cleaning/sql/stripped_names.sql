-- uses: tidy_customers
SELECT customer_id, full_name AS before, stripped_name AS after FROM tidy_customers WHERE before <> after
