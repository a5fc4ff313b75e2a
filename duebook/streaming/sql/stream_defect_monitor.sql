WITH checked AS (
    SELECT true AS is_customer, *, regexp_replace(city, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped
    FROM customer_feed
    UNION BY NAME
    SELECT false AS is_customer, order_feed.*, signup_date FROM order_feed LEFT JOIN customers USING (customer_id)
)
SELECT extracted_at,
       count(*) FILTER (is_customer) AS customer_rows,
       count(*) FILTER (regexp_matches(full_name, '^[\s\v\x85\pZ]|[\s\v\x85\pZ]$')) AS padded_names,
       count(*) FILTER (is_customer AND city IS NULL) AS missing_cities,
       count(*) FILTER (city <> upper(stripped[1]) || lower(stripped[2:])) AS untidy_cities,
       count(*) FILTER (contains(phone_number, 'ERR')) AS phone_texts,
       count(*) FILTER (credit_limit < 0) AS negative_limits,
       count(*) FILTER (NOT is_customer) AS order_rows,
       count(*) FILTER (NOT is_customer AND total_amount IS NULL) AS missing_amounts,
       count(*) FILTER (order_date < signup_date) AS early_orders
FROM checked GROUP BY ALL
