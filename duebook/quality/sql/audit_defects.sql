-- uses: tidy_customers
WITH found (defect, table_name, rows_found) AS (
    SELECT 'lower_case_city', 'customers', count(*) FROM tidy_customers
    WHERE city <> proper_city AND city = lower(city)
    UNION ALL SELECT 'mixed_case_city', 'customers', count(*) FROM tidy_customers
    WHERE city <> proper_city AND city <> lower(city)
    UNION ALL SELECT 'missing_city', 'customers', count(*) FROM customers WHERE city IS NULL
    UNION ALL SELECT 'phone_text', 'customers', count(*) FROM customers WHERE contains(phone_number, 'ERR')
    UNION ALL SELECT 'negative_limit', 'customers', count(*) FROM customers WHERE credit_limit < 0
    UNION ALL SELECT 'padded_name', 'customers', count(*) FROM tidy_customers WHERE full_name <> stripped_name
    UNION ALL SELECT 'missing_amount', 'loan_orders', count(*) FROM loan_orders WHERE total_amount IS NULL
    UNION ALL SELECT 'order_before_signup', 'loan_orders', count(*)
    FROM loan_orders JOIN customers USING (customer_id) WHERE order_date < signup_date
    UNION ALL SELECT 'unknown_status', 'installments', count(*) FROM installments
    WHERE coalesce(installment_status, '') NOT IN ('completed', 'active', 'late')
    UNION ALL SELECT 'outlier_installment', 'installments', count(*) FROM installments
    WHERE monthly_payment_amount > 50000
    UNION ALL SELECT 'early_payment', 'repayments_log', count(*)
    FROM repayments_log JOIN installments USING (installment_id) WHERE payment_date < due_date - INTERVAL 360 DAY
), sizes (table_name, rows_checked) AS (
    SELECT 'customers', count(*) FROM customers
    UNION ALL SELECT 'loan_orders', count(*) FROM loan_orders
    UNION ALL SELECT 'installments', count(*) FROM installments
    UNION ALL SELECT 'repayments_log', count(*) FROM repayments_log
)
SELECT defect, table_name, rows_checked, rows_found FROM found JOIN sizes USING (table_name)
