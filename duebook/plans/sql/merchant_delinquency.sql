-- uses: installment_balances
WITH by_plan AS (
    SELECT plan_id, sum(owed) AS plan_balance, bool_or(owed > 0 AND due_date < '2026-06-01') AS is_at_risk
    FROM installment_balances GROUP BY ALL
), by_merchant AS (
    SELECT merchant_id, category, count(*) FILTER (plan_balance > 0) AS open_plans,
           coalesce(sum(plan_balance), 0)::DECIMAL(20, 2) AS balance,
           sum(if(is_at_risk, plan_balance, 0))::DECIMAL(20, 2) AS at_risk_balance
    FROM merchants LEFT JOIN loan_orders USING (merchant_id) LEFT JOIN payment_plans USING (order_id)
    LEFT JOIN by_plan USING (plan_id)
    GROUP BY ALL
)
SELECT *, at_risk_balance / nullif(balance, 0) AS at_risk_share,
       sum(at_risk_balance) OVER peers / nullif(sum(balance) OVER peers, 0) AS category_share
FROM by_merchant WINDOW peers AS (PARTITION BY category)
