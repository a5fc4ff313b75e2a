-- uses: clean_installments, clean_repayments
WITH at_cut_offs AS (
    SELECT *, DATE '2024-01-01' + to_months(unnest(range(31))::INT) AS cut_off
    FROM clean_installments LEFT JOIN clean_repayments USING (installment_id) WHERE due_date IS NOT NULL
), still_open AS (
    SELECT plan_id, cut_off, cut_off::DATE - due_date::DATE AS days
    FROM at_cut_offs
    GROUP BY installment_id, plan_id, due_date, monthly_payment_amount, cut_off
    HAVING coalesce(sum(amount_paid) FILTER (payment_date < cut_off), 0) < coalesce(monthly_payment_amount, 0)
), states AS (
    SELECT plan_id, cut_off,
           CASE WHEN max(days) > 90 THEN '91+' WHEN max(days) > 60 THEN '61-90' WHEN max(days) > 30 THEN '31-60'
                WHEN max(days) > 0 THEN '1-30' ELSE 'current' END AS state
    FROM still_open GROUP BY plan_id, cut_off
), plan_months AS (
    SELECT plan_id, order_date, DATE '2024-01-01' + to_months(unnest(range(30))::INT) AS month
    FROM payment_plans JOIN loan_orders USING (order_id)
)
SELECT month::DATE AS month, coalesce(a.state, 'closed') AS from_state, coalesce(b.state, 'closed') AS to_state,
       count(*) AS plans
FROM plan_months p
LEFT JOIN states a ON a.plan_id = p.plan_id AND a.cut_off = month
LEFT JOIN states b ON b.plan_id = p.plan_id AND b.cut_off = month + INTERVAL 1 MONTH
WHERE order_date < month
GROUP BY ALL
