-- uses: clean_installments, clean_repayments
WITH missed AS (
    SELECT plan_id, due_date + INTERVAL 30 DAY AS deadline
    FROM clean_installments LEFT JOIN clean_repayments USING (installment_id)
    WHERE deadline < '2026-07-01'
    GROUP BY installment_id, plan_id, due_date, monthly_payment_amount
    HAVING coalesce(sum(amount_paid) FILTER (payment_date <= due_date + INTERVAL 30 DAY), 0)
         < coalesce(monthly_payment_amount, 0)
), ages AS (
    SELECT plan_id, date_trunc('month', order_date)::DATE AS vintage,
           unnest(range(date_diff('month', vintage, DATE '2026-07-01')))::INT AS age
    FROM payment_plans JOIN loan_orders USING (order_id) WHERE order_date < '2026-07-01'
)
SELECT vintage, age, count(*) AS plans, count(*) FILTER (first_miss < vintage + to_months(age + 1)) AS bad_plans,
       bad_plans / plans AS bad_share
FROM ages LEFT JOIN (SELECT plan_id, min(deadline) AS first_miss FROM missed GROUP BY ALL) USING (plan_id)
GROUP BY vintage, age
