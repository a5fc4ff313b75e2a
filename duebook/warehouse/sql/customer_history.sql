WITH changes AS (
    SELECT * FROM (FROM customers UNION BY NAME FROM customer_feed)
    WINDOW seen AS (PARTITION BY customer_id ORDER BY extracted_at NULLS FIRST)
    QUALIFY row_number() OVER seen = 1 OR full_name IS DISTINCT FROM lag(full_name) OVER seen
         OR city IS DISTINCT FROM lag(city) OVER seen OR credit_limit IS DISTINCT FROM lag(credit_limit) OVER seen
)
SELECT customer_id, (row_number() OVER kept)::INT AS version, full_name, city, credit_limit,
       extracted_at AS valid_from, lead(extracted_at) OVER kept AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW kept AS (PARTITION BY customer_id ORDER BY extracted_at NULLS FIRST)
