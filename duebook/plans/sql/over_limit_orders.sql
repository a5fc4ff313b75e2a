WITH borrowed AS (
    SELECT *, sum(coalesce(total_amount, 0)) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS ordered
    FROM loan_orders WHERE order_date IS NOT NULL
), repaid AS (
    SELECT DISTINCT customer_id, payment_date,
           sum(amount_paid) OVER (PARTITION BY customer_id ORDER BY payment_date) AS paid
    FROM repayments_log JOIN installments USING (installment_id) JOIN payment_plans USING (plan_id)
    JOIN loan_orders USING (order_id)
    WHERE payment_date IS NOT NULL
)
SELECT order_id, b.customer_id, order_date, (ordered - coalesce(paid, 0))::DECIMAL(20, 2) AS debt,
       abs(c.credit_limit) AS credit_limit
FROM borrowed b JOIN customers c USING (customer_id)
ASOF LEFT JOIN repaid r ON r.customer_id = b.customer_id AND r.payment_date <= b.order_date
WHERE debt > abs(c.credit_limit)
