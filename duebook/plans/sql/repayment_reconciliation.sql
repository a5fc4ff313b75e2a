-- uses: installment_balances
SELECT installment_id, amount, status, payments, paid,
       CASE WHEN amount IS NULL THEN 'no_amount'
            WHEN paid > amount THEN 'overpaid'
            WHEN status = 'completed' AND paid < amount THEN 'completed_but_unpaid'
            WHEN status <> 'completed' AND paid = amount THEN 'paid_but_open' END AS finding
FROM installment_balances WHERE finding IS NOT NULL
