-- For each of the 24 runs, every order as that run sees it, with the terms of its lowest plan if it has one.
WITH runs AS (
    SELECT unnest(generate_series(TIMESTAMP '2026-07-01 01:00:00', TIMESTAMP '2026-07-02', INTERVAL 1 HOUR)) AS run_at
), seen_orders AS (
    SELECT * EXCLUDE (extracted_at)
    FROM runs JOIN (FROM loan_orders UNION ALL BY NAME FROM order_feed) ON coalesce(extracted_at <= run_at, true)
    QUALIFY row_number() OVER (PARTITION BY run_at, order_id ORDER BY extracted_at DESC NULLS LAST) = 1
), seen_plans AS (
    SELECT * EXCLUDE (extracted_at)
    FROM runs JOIN (FROM payment_plans UNION ALL BY NAME FROM plan_feed) ON coalesce(extracted_at <= run_at, true)
    QUALIFY row_number() OVER (PARTITION BY run_at, plan_id ORDER BY extracted_at DESC NULLS LAST) = 1
)
SELECT order_id, customer_id, merchant_id, order_date::DATE AS order_date_key, total_amount,
       order_date AS order_time, duration_months, interest_rate, run_at,
       plan_id IS NOT NULL AS has_plan, coalesce(order_date >= run_at - INTERVAL 1 HOUR, false) AS is_recent
FROM seen_orders LEFT JOIN seen_plans USING (run_at, order_id)
QUALIFY row_number() OVER (PARTITION BY run_at, order_id ORDER BY plan_id) = 1
