-- uses: fact_orders
WITH extracts AS (
    SELECT extracted_at AS seen_at FROM order_feed UNION SELECT extracted_at FROM plan_feed
), seen_orders AS (
    SELECT * EXCLUDE (extracted_at) FROM extracts
    JOIN (FROM loan_orders UNION ALL BY NAME FROM order_feed) ON coalesce(extracted_at <= seen_at, true)
    QUALIFY row_number() OVER (PARTITION BY seen_at, order_id ORDER BY extracted_at DESC NULLS LAST) = 1
), seen_plans AS (
    SELECT * EXCLUDE (extracted_at) FROM extracts
    JOIN (FROM payment_plans UNION ALL BY NAME FROM plan_feed) ON coalesce(extracted_at <= seen_at, true)
    QUALIFY row_number() OVER (PARTITION BY seen_at, plan_id ORDER BY extracted_at DESC NULLS LAST) = 1
)
SELECT * FROM fact_orders
UNION ALL
SELECT order_id, customer_id, merchant_id, order_date::DATE, total_amount, order_date, duration_months, interest_rate
FROM seen_orders JOIN seen_plans USING (seen_at, order_id) ANTI JOIN fact_orders USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seen_at, plan_id) = 1
