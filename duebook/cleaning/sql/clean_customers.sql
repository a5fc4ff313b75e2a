-- uses: tidy_customers
SELECT customer_id,
       stripped_name AS full_name,
       coalesce(nullif(proper_city, 'None'), 'Unknown') AS city,
       replace(phone_number, 'ERR', '00') AS phone_number,
       abs(credit_limit) AS credit_limit,
       signup_date
FROM tidy_customers
