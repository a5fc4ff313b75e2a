-- uses: installment_balances
SELECT *, exposure / nullif(credit_limit, 0) AS utilization, coalesce(exposure > credit_limit, false) AS over_limit
FROM (
    SELECT customer_id, abs(credit_limit) AS credit_limit, coalesce(sum(owed), 0)::DECIMAL(20, 2) AS exposure,
           count(DISTINCT plan_id) FILTER (owed > 0) AS open_plans
    FROM customers LEFT JOIN loan_orders USING (customer_id) LEFT JOIN payment_plans USING (order_id)
    LEFT JOIN installment_balances USING (plan_id)
    GROUP BY ALL
)
