-- uses: first_order_versions
SELECT date_trunc('hour', order_date) AS hour_start, merchant_id, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount,
       count(*) FILTER (extracted_at > order_date + INTERVAL 1 HOUR) AS late_orders
FROM first_order_versions WHERE order_date IS NOT NULL GROUP BY ALL
