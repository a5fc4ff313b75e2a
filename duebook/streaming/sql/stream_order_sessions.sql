WITH flagged AS (
    SELECT *, order_date <= lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id)
                            + INTERVAL 30 MINUTE AS continues
    FROM loan_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), numbered AS (
    SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS number
    FROM flagged
)
SELECT customer_id, min(order_date) AS session_start, max(order_date) AS session_end, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount
FROM numbered GROUP BY customer_id, number
