SELECT order_id, customer_id, order_date, count(*) OVER span AS orders_24h,
       coalesce(sum(total_amount) OVER span, 0)::DECIMAL(20, 2) AS amount_24h
FROM loan_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW span AS (PARTITION BY customer_id ORDER BY order_date RANGE INTERVAL 24 HOUR PRECEDING)
QUALIFY orders_24h >= 3
