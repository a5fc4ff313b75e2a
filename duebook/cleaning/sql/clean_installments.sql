WITH normal AS (
    SELECT (sum(monthly_payment_amount) * 100)::BIGINT AS cents, count(*) AS n
    FROM installments WHERE monthly_payment_amount < 50000
)
SELECT installment_id, plan_id, due_date,
       if(monthly_payment_amount > 50000,
          (SELECT (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) FROM normal),
          monthly_payment_amount) AS monthly_payment_amount,
       if(installment_status IN ('completed', 'active', 'late'), installment_status, 'active') AS installment_status
FROM installments
