-- uses: orders_seen_by_run
SELECT order_id, customer_id, merchant_id, total_amount, order_time AS order_date
FROM orders_seen_by_run WHERE run_at = '2026-07-01 20:00:00' AND is_recent
