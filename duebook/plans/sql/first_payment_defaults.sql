-- uses: clean_installments, clean_repayments
WITH first_installments AS (
    SELECT * FROM clean_installments QUALIFY due_date = min(due_date) OVER (PARTITION BY plan_id)
), outcomes AS (
    SELECT plan_id,
           coalesce(sum(amount_paid) FILTER (payment_date <= due_date + INTERVAL 30 DAY), 0)
               < coalesce(monthly_payment_amount, 0) AS is_missed
    FROM first_installments LEFT JOIN clean_repayments USING (installment_id)
    WHERE due_date + INTERVAL 30 DAY < '2026-07-01'
    GROUP BY installment_id, plan_id, monthly_payment_amount
)
SELECT merchant_id, date_trunc('month', order_date)::DATE AS month, count(DISTINCT plan_id) AS plans,
       count(DISTINCT plan_id) FILTER (is_missed) AS defaults, defaults / plans AS default_share
FROM outcomes JOIN payment_plans USING (plan_id) JOIN loan_orders USING (order_id)
GROUP BY 1, 2
