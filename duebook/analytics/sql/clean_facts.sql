-- uses: clean_orders, first_plans
SELECT order_id, customer_id, merchant_id, total_amount, order_date AS order_time, duration_months, interest_rate
FROM clean_orders JOIN first_plans USING (order_id)
