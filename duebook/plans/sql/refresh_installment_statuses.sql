-- uses: installment_balances
SELECT installment_id, installment_status AS old_status,
       CASE WHEN amount IS NULL THEN status WHEN paid >= amount THEN 'completed'
            WHEN installments.due_date < '2026-07-01' THEN 'late' ELSE 'active' END AS new_status
FROM installment_balances JOIN installments USING (installment_id)
WHERE old_status IS DISTINCT FROM new_status
