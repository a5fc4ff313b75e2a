-- uses: orders_seen_by_run, fact_orders
SELECT * EXCLUDE (run_at, has_plan, is_recent), run_at AS loaded_at
FROM orders_seen_by_run ANTI JOIN fact_orders USING (order_id)
WHERE is_recent AND has_plan
QUALIFY run_at = min(run_at) OVER (PARTITION BY order_id)
