-- uses: clean_installments
SELECT installment_id, plan_id, due_date, monthly_payment_amount AS amount, installment_status AS status,
       count(repayment_id) AS payments, coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) AS paid,
       greatest(coalesce(amount, 0) - paid, 0) AS owed
FROM clean_installments LEFT JOIN repayments_log USING (installment_id)
GROUP BY 1, 2, 3, 4, 5
