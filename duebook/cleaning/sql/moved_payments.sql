SELECT repayment_id, payment_date AS before, due_date - INTERVAL 1 DAY AS after
FROM repayments_log JOIN installments USING (installment_id) WHERE payment_date < due_date - INTERVAL 360 DAY
