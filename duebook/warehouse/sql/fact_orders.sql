-- uses: first_plans
SELECT order_id, customer_id, merchant_id, order_date::DATE AS order_date_key, total_amount,
       order_date AS order_time, duration_months, interest_rate
FROM loan_orders JOIN first_plans USING (order_id)
