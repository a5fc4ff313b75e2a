-- uses: orders_seen_by_run, fact_orders
SELECT *, false AS is_new FROM fact_orders
UNION ALL
SELECT * EXCLUDE (run_at, has_plan, is_recent), true
FROM orders_seen_by_run ANTI JOIN fact_orders USING (order_id)
WHERE run_at = '2026-07-01 20:00:00' AND is_recent AND has_plan
