-- uses: installment_balances, delinquency_aging
SELECT date_trunc('month', due_date)::DATE AS due_month, bucket, count(*) AS installments,
       sum(owed)::DECIMAL(20, 2) AS balance
FROM installment_balances JOIN delinquency_aging USING (plan_id)
WHERE owed > 0
GROUP BY ALL
