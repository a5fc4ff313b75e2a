WITH history AS (
    SELECT 'customer_feed' AS feed, customer_id AS id, extracted_at,
           dense_rank() OVER (ORDER BY full_name, city, phone_number, credit_limit, signup_date) AS content
    FROM (FROM customers UNION ALL BY NAME FROM customer_feed)
    UNION ALL
    SELECT 'merchant_feed', merchant_id, extracted_at,
           dense_rank() OVER (ORDER BY merchant_name, category, commission_rate)
    FROM (FROM merchants UNION ALL BY NAME FROM merchant_feed)
    UNION ALL
    SELECT 'order_feed', order_id, extracted_at,
           dense_rank() OVER (ORDER BY customer_id, merchant_id, total_amount, order_date)
    FROM (FROM loan_orders UNION ALL BY NAME FROM order_feed)
    UNION ALL
    SELECT 'plan_feed', plan_id, extracted_at, dense_rank() OVER (ORDER BY order_id, duration_months, interest_rate)
    FROM (FROM payment_plans UNION ALL BY NAME FROM plan_feed)
), effects AS (
    SELECT feed, extracted_at,
           CASE WHEN lag(id) OVER versions IS NULL THEN 'inserted'
                WHEN lag(extracted_at) OVER versions = extracted_at THEN 'repeated'
                WHEN lag(content) OVER versions = content THEN 'unchanged' ELSE 'changed' END AS effect
    FROM history WINDOW versions AS (PARTITION BY feed, id ORDER BY extracted_at NULLS FIRST)
)
SELECT feed, extracted_at, count(*) AS rows_received,
       count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'changed') AS changed,
       count(*) FILTER (effect = 'unchanged') AS unchanged, count(*) FILTER (effect = 'repeated') AS repeated
FROM effects WHERE extracted_at IS NOT NULL GROUP BY ALL
