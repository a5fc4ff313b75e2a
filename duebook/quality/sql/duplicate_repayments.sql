WITH flagged AS (
    SELECT *, payment_date <= lag(payment_date) OVER (
        PARTITION BY installment_id, amount_paid, payment_method ORDER BY payment_date, repayment_id
    ) + INTERVAL 300 SECOND AS is_duplicate
    FROM repayments_log
    WHERE installment_id IS NOT NULL AND payment_date IS NOT NULL AND amount_paid > 0
)
SELECT repayment_id,
       last_value(if(is_duplicate, NULL, repayment_id) IGNORE NULLS) OVER (
           PARTITION BY installment_id, amount_paid, payment_method ORDER BY payment_date, repayment_id
       ) AS original_id,
       installment_id, amount_paid, payment_date
FROM flagged
QUALIFY is_duplicate
