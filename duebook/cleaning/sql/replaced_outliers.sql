-- uses: clean_installments
SELECT installment_id, r.monthly_payment_amount AS before, c.monthly_payment_amount AS after
FROM installments r JOIN clean_installments c USING (installment_id) WHERE r.monthly_payment_amount > 50000
