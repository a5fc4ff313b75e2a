-- uses: orders_seen_by_run, fact_orders
SELECT order_id, order_time AS order_date, total_amount,
       CASE WHEN bool_or(is_recent) OVER whole_day THEN 'late_plan'
            WHEN order_time IS NULL THEN 'no_date' ELSE 'too_old' END AS reason
FROM orders_seen_by_run ANTI JOIN fact_orders USING (order_id)
WINDOW whole_day AS (PARTITION BY order_id)
QUALIFY run_at = '2026-07-02' AND has_plan AND NOT bool_or(is_recent AND has_plan) OVER whole_day
