-- uses: current_orders, current_plans
SELECT order_id, customer_id, merchant_id, order_date::DATE AS order_date_key, total_amount,
       order_date AS order_time, duration_months, interest_rate
FROM current_orders JOIN current_plans USING (order_id)
QUALIFY plan_id = min(plan_id) OVER (PARTITION BY order_id)
