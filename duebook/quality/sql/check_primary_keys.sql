WITH appended AS (
    SELECT 'customers' AS table_name, customer_id AS key_value, * FROM customers
    UNION ALL BY NAME SELECT 'customers' AS table_name, customer_id AS key_value, * FROM customer_feed
    UNION ALL BY NAME SELECT 'merchants' AS table_name, merchant_id AS key_value, * FROM merchants
    UNION ALL BY NAME SELECT 'merchants' AS table_name, merchant_id AS key_value, * FROM merchant_feed
    UNION ALL BY NAME SELECT 'products' AS table_name, product_id AS key_value, * FROM products
    UNION ALL BY NAME SELECT 'loan_orders' AS table_name, order_id AS key_value, * FROM loan_orders
    UNION ALL BY NAME SELECT 'loan_orders' AS table_name, order_id AS key_value, * FROM order_feed
    UNION ALL BY NAME SELECT 'payment_plans' AS table_name, plan_id AS key_value, * FROM payment_plans
    UNION ALL BY NAME SELECT 'payment_plans' AS table_name, plan_id AS key_value, * FROM plan_feed
    UNION ALL BY NAME SELECT 'installments' AS table_name, installment_id AS key_value, * FROM installments
    UNION ALL BY NAME SELECT 'repayments_log' AS table_name, repayment_id AS key_value, * FROM repayments_log
)
SELECT table_name, key_value, sum(copies)::BIGINT AS row_count, count(*) AS versions
FROM (SELECT * EXCLUDE (extracted_at), count(*) AS copies FROM appended GROUP BY ALL)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR row_count > 1
