-- uses: clean_customers, clean_orders, clean_installments, clean_repayments
WITH compared (table_name, row_id, column_name, old_value, new_value) AS (
    SELECT 'customers', customer_id, unnest(['full_name', 'city', 'phone_number', 'credit_limit']),
           unnest([r.full_name, r.city, r.phone_number, r.credit_limit::VARCHAR]),
           unnest([c.full_name, c.city, c.phone_number, c.credit_limit::VARCHAR])
    FROM customers r JOIN clean_customers c USING (customer_id)
    UNION ALL
    SELECT 'loan_orders', order_id, unnest(['total_amount', 'order_date']),
           unnest([r.total_amount::VARCHAR, strftime(r.order_date, '%Y-%m-%d %H:%M:%S.%f')]),
           unnest([c.total_amount::VARCHAR, strftime(c.order_date, '%Y-%m-%d %H:%M:%S.%f')])
    FROM loan_orders r JOIN clean_orders c USING (order_id)
    UNION ALL
    SELECT 'installments', installment_id, unnest(['monthly_payment_amount', 'installment_status']),
           unnest([r.monthly_payment_amount::VARCHAR, r.installment_status]),
           unnest([c.monthly_payment_amount::VARCHAR, c.installment_status])
    FROM installments r JOIN clean_installments c USING (installment_id)
    UNION ALL
    SELECT 'repayments_log', repayment_id, 'payment_date',
           strftime(r.payment_date, '%Y-%m-%d %H:%M:%S.%f'), strftime(c.payment_date, '%Y-%m-%d %H:%M:%S.%f')
    FROM repayments_log r JOIN clean_repayments c USING (repayment_id)
)
SELECT table_name, row_id, column_name, 'changed' AS action, old_value, new_value
FROM compared WHERE old_value IS DISTINCT FROM new_value
UNION ALL
SELECT 'loan_orders', order_id, 'customer_id', 'dropped', customer_id::VARCHAR, NULL
FROM loan_orders ANTI JOIN clean_orders USING (order_id)
UNION ALL
SELECT 'repayments_log', repayment_id, 'installment_id', 'dropped', installment_id::VARCHAR, NULL
FROM repayments_log ANTI JOIN clean_repayments USING (repayment_id)
