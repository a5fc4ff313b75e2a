SELECT * FROM payment_plans WHERE order_id IS NOT NULL
QUALIFY plan_id = min(plan_id) OVER (PARTITION BY order_id)
