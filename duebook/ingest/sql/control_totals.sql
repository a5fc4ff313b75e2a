WITH totals (table_name, row_count, min_id, max_id, null_values, text_length, decimal_total, latest_time) AS (
    SELECT 'customers', count(*), min(customer_id), max(customer_id),
           5 * count(*) - count(full_name) - count(city) - count(phone_number) - count(credit_limit)
                        - count(signup_date),
           sum(length(concat(full_name, city, phone_number))), sum(credit_limit), max(signup_date)
    FROM customers
    UNION ALL
    SELECT 'merchants', count(*), min(merchant_id), max(merchant_id),
           3 * count(*) - count(merchant_name) - count(category) - count(commission_rate),
           sum(length(concat(merchant_name, category))), sum(commission_rate), NULL
    FROM merchants
    UNION ALL
    SELECT 'products', count(*), min(product_id), max(product_id),
           3 * count(*) - count(merchant_id) - count(product_name) - count(price),
           sum(length(product_name)), sum(price), NULL
    FROM products
    UNION ALL
    SELECT 'loan_orders', count(*), min(order_id), max(order_id),
           4 * count(*) - count(customer_id) - count(merchant_id) - count(total_amount) - count(order_date),
           0, sum(total_amount), max(order_date)
    FROM loan_orders
    UNION ALL
    SELECT 'payment_plans', count(*), min(plan_id), max(plan_id),
           3 * count(*) - count(order_id) - count(duration_months) - count(interest_rate),
           0, sum(interest_rate), NULL
    FROM payment_plans
    UNION ALL
    SELECT 'installments', count(*), min(installment_id), max(installment_id),
           4 * count(*) - count(plan_id) - count(due_date) - count(monthly_payment_amount)
                        - count(installment_status),
           sum(length(installment_status)), sum(monthly_payment_amount), max(due_date)
    FROM installments
    UNION ALL
    SELECT 'repayments_log', count(*), min(repayment_id), max(repayment_id),
           4 * count(*) - count(installment_id) - count(amount_paid) - count(payment_date) - count(payment_method),
           sum(length(payment_method)), sum(amount_paid), max(payment_date)
    FROM repayments_log
)
SELECT * REPLACE (coalesce(text_length, 0)::BIGINT AS text_length,
                  coalesce(decimal_total, 0)::DECIMAL(20, 2) AS decimal_total)
FROM totals
