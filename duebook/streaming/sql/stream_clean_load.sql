-- uses: stream_dim_customers
WITH extracts AS (
    SELECT '-infinity'::TIMESTAMP AS seen_at UNION SELECT extracted_at FROM order_feed
    UNION SELECT extracted_at FROM plan_feed UNION SELECT extracted_at FROM customer_feed
), seen_orders AS (
    SELECT * EXCLUDE (extracted_at) FROM extracts
    JOIN (FROM loan_orders UNION ALL BY NAME FROM order_feed) ON coalesce(extracted_at <= seen_at, true)
    QUALIFY row_number() OVER (PARTITION BY seen_at, order_id ORDER BY extracted_at DESC NULLS LAST) = 1
), seen_plans AS (
    SELECT * EXCLUDE (extracted_at) FROM extracts
    JOIN (FROM payment_plans UNION ALL BY NAME FROM plan_feed) ON coalesce(extracted_at <= seen_at, true)
    QUALIFY row_number() OVER (PARTITION BY seen_at, plan_id ORDER BY extracted_at DESC NULLS LAST) = 1
), seen_customers AS (
    SELECT seen_at, customer_id, signup_date FROM extracts
    JOIN (FROM customers UNION ALL BY NAME FROM customer_feed) ON coalesce(extracted_at <= seen_at, true)
    QUALIFY row_number() OVER (PARTITION BY seen_at, customer_id ORDER BY extracted_at DESC NULLS LAST) = 1
), means AS (
    SELECT seen_at, (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) AS mean
    FROM (SELECT seen_at, (sum(total_amount) * 100)::BIGINT AS cents, count(total_amount) AS n
          FROM seen_orders GROUP BY ALL)
)
SELECT order_id, customer_id, merchant_id,
       if(order_date < signup_date, signup_date + INTERVAL 1 HOUR, order_date)::DATE AS order_date_key,
       coalesce(total_amount, mean) AS total_amount,
       if(order_date < signup_date, signup_date + INTERVAL 1 HOUR, order_date) AS order_time,
       duration_months, interest_rate, nullif(seen_at, '-infinity') AS loaded_at, full_name, city, credit_limit
FROM seen_orders JOIN seen_plans USING (seen_at, order_id) JOIN seen_customers USING (seen_at, customer_id)
JOIN means USING (seen_at) JOIN stream_dim_customers USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seen_at, plan_id) = 1
