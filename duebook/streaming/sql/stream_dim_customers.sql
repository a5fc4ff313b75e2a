-- uses: current_customers
SELECT customer_id, regexp_replace(full_name, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS full_name,
       coalesce(nullif(upper(stripped[1]) || lower(stripped[2:]), 'None'), 'Unknown') AS city,
       abs(credit_limit) AS credit_limit, extracted_at AS updated_at
FROM (SELECT *, regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped FROM current_customers)
