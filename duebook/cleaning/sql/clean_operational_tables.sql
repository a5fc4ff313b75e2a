-- uses: clean_customers, clean_orders, clean_installments, clean_repayments, repair_log
WITH written (table_name, rows_in, rows_out, decimal_total) AS (
    SELECT 'customers', (SELECT count(*) FROM customers), count(*), sum(credit_limit) FROM clean_customers
    UNION ALL SELECT 'merchants', count(*), count(*), sum(commission_rate) FROM merchants
    UNION ALL SELECT 'products', count(*), count(*), sum(price) FROM products
    UNION ALL SELECT 'loan_orders', (SELECT count(*) FROM loan_orders), count(*), sum(total_amount)
              FROM clean_orders
    UNION ALL SELECT 'payment_plans', count(*), count(*), sum(interest_rate) FROM payment_plans
    UNION ALL SELECT 'installments', count(*), count(*), sum(monthly_payment_amount) FROM clean_installments
    UNION ALL SELECT 'repayments_log', (SELECT count(*) FROM repayments_log), count(*), sum(amount_paid)
              FROM clean_repayments
)
SELECT table_name, rows_in, rows_out,
       (SELECT count(DISTINCT row_id) FROM repair_log l
        WHERE l.table_name = written.table_name AND action = 'changed') AS rows_changed,
       coalesce(decimal_total, 0)::DECIMAL(20, 2) AS decimal_total
FROM written
