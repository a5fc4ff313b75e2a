-- uses: clean_installments, clean_repayments
WITH entries (plan_id, kind, entry_id, entry_time, amount) AS (
    SELECT plan_id, 'charge', installment_id, due_date, coalesce(monthly_payment_amount, 0) FROM clean_installments
    UNION ALL
    SELECT plan_id, 'payment', repayment_id, payment_date, coalesce(-amount_paid, 0)
    FROM clean_repayments JOIN installments USING (installment_id)
)
SELECT plan_id, row_number() OVER so_far AS line, kind, entry_id, entry_time, amount::DECIMAL(10, 2) AS amount,
       (sum(amount) OVER so_far)::DECIMAL(20, 2) AS balance
FROM entries WHERE plan_id IS NOT NULL
WINDOW so_far AS (PARTITION BY plan_id ORDER BY entry_time NULLS LAST, kind = 'payment', entry_id)
