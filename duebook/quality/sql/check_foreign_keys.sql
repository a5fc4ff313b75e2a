-- uses: fact_orders
SELECT * FROM (
    SELECT 'products' AS table_name, 'merchant_id' AS column_name, product_id AS row_id,
           merchant_id::VARCHAR AS missing_value
    FROM products ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'loan_orders', 'merchant_id', order_id, merchant_id::VARCHAR
    FROM loan_orders ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'loan_orders', 'customer_id', order_id, customer_id::VARCHAR
    FROM loan_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'payment_plans', 'order_id', plan_id, order_id::VARCHAR
    FROM payment_plans ANTI JOIN loan_orders USING (order_id)
    UNION ALL SELECT 'installments', 'plan_id', installment_id, plan_id::VARCHAR
    FROM installments ANTI JOIN payment_plans USING (plan_id)
    UNION ALL SELECT 'repayments_log', 'installment_id', repayment_id, installment_id::VARCHAR
    FROM repayments_log ANTI JOIN installments USING (installment_id)
    UNION ALL SELECT 'fact_orders', 'customer_id', order_id, customer_id::VARCHAR
    FROM fact_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'fact_orders', 'merchant_id', order_id, merchant_id::VARCHAR
    FROM fact_orders ANTI JOIN merchants USING (merchant_id)
    UNION ALL SELECT 'fact_orders', 'order_date_key', order_id, order_date_key::VARCHAR
    FROM fact_orders WHERE year(order_date_key) NOT BETWEEN 2024 AND 2030
) WHERE missing_value IS NOT NULL
