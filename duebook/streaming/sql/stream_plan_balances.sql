-- uses: clean_installments, clean_repayments
WITH bills AS (
    SELECT plan_id, coalesce(sum(monthly_payment_amount), 0)::DECIMAL(20, 2) AS billed
    FROM clean_installments WHERE plan_id IS NOT NULL GROUP BY ALL
)
SELECT plan_id, billed, count(repayment_id) AS payments, coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) AS paid,
       (billed - paid)::DECIMAL(20, 2) AS balance, max(payment_date) AS last_payment
FROM bills JOIN installments USING (plan_id) LEFT JOIN clean_repayments USING (installment_id)
GROUP BY plan_id, billed
