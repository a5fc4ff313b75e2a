-- uses: clean_installments, clean_repayments
WITH running AS (
    SELECT installment_id, payment_date, monthly_payment_amount AS amount,
           sum(coalesce(amount_paid, 0)) OVER (PARTITION BY installment_id ORDER BY payment_date) AS so_far
    FROM clean_repayments JOIN clean_installments USING (installment_id) WHERE payment_date IS NOT NULL
), covered AS (
    FROM running QUALIFY min(so_far) OVER (PARTITION BY installment_id ORDER BY payment_date DESC) >= amount
), settled AS (
    SELECT installment_id, min(payment_date) AS settled_at FROM covered GROUP BY ALL
), received AS (
    SELECT installment_id, count(*) AS payments, sum(amount_paid) AS paid FROM clean_repayments GROUP BY ALL
)
SELECT installment_id, plan_id, order_id, customer_id, merchant_id, due_date::DATE AS due_date_key,
       monthly_payment_amount AS amount, installment_status AS status, coalesce(payments, 0) AS payments,
       coalesce(paid, 0)::DECIMAL(20, 2) AS paid, settled_at, (settled_at::DATE - due_date::DATE)::INT AS days_late
FROM clean_installments
LEFT JOIN payment_plans USING (plan_id) LEFT JOIN loan_orders USING (order_id)
LEFT JOIN received USING (installment_id) LEFT JOIN settled USING (installment_id)
