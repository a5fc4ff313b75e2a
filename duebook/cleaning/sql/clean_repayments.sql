SELECT repayment_id, installment_id, amount_paid,
       if(payment_date < due_date - INTERVAL 360 DAY, due_date - INTERVAL 1 DAY, payment_date) AS payment_date,
       payment_method
FROM repayments_log JOIN installments USING (installment_id)
