-- uses: installment_schedule
SELECT (SELECT coalesce(max(installment_id), 0) FROM installments)
           + row_number() OVER (ORDER BY plan_id, installment_number) AS installment_id,
       plan_id, due_date, amount AS monthly_payment_amount, 'active' AS installment_status
FROM installment_schedule ANTI JOIN installments USING (plan_id)
