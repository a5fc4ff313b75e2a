WITH flagged AS (
    SELECT *, order_date <= lag(order_date) OVER (
        PARTITION BY customer_id, merchant_id, total_amount ORDER BY order_date, order_id
    ) + INTERVAL 300 SECOND AS is_duplicate
    FROM loan_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND total_amount > 0
)
SELECT order_id,
       last_value(if(is_duplicate, NULL, order_id) IGNORE NULLS) OVER (
           PARTITION BY customer_id, merchant_id, total_amount ORDER BY order_date, order_id
       ) AS original_id,
       customer_id, merchant_id, total_amount, order_date
FROM flagged
QUALIFY is_duplicate
