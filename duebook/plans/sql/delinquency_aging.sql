-- uses: installment_balances
SELECT plan_id, sum(owed)::DECIMAL(20, 2) AS balance,
       sum(if(due_date < '2026-07-01', owed, 0))::DECIMAL(20, 2) AS overdue,
       max(if(owed > 0 AND due_date < '2026-07-01', DATE '2026-07-01' - due_date::DATE, 0))::INT AS days_past_due,
       CASE WHEN days_past_due > 90 THEN '91+' WHEN days_past_due > 60 THEN '61-90'
            WHEN days_past_due > 30 THEN '31-60' WHEN days_past_due > 0 THEN '1-30' ELSE 'current' END AS bucket
FROM installment_balances WHERE plan_id IS NOT NULL
GROUP BY plan_id HAVING balance > 0
