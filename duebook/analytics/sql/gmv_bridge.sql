-- uses: mean_order_amount, first_plans
WITH classed AS (
    SELECT merchant_id, total_amount, coalesce(total_amount, (SELECT amount FROM mean_order_amount), 0) AS filled,
           CASE WHEN customers.customer_id IS NULL THEN 'no_customer'
                WHEN plan_id IS NULL THEN 'no_plan' ELSE 'fact' END AS class
    FROM loan_orders LEFT JOIN customers USING (customer_id) LEFT JOIN first_plans USING (order_id)
)
SELECT merchant_id, count(*) AS raw_orders, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS raw_amount,
       (sum(filled) - raw_amount)::DECIMAL(20, 2) AS imputed_amount,
       count(*) FILTER (class = 'no_customer') AS no_customer_orders,
       sum(if(class = 'no_customer', filled, 0))::DECIMAL(20, 2) AS no_customer_amount,
       count(*) FILTER (class = 'no_plan') AS no_plan_orders,
       sum(if(class = 'no_plan', filled, 0))::DECIMAL(20, 2) AS no_plan_amount,
       count(*) FILTER (class = 'fact') AS fact_orders,
       sum(if(class = 'fact', filled, 0))::DECIMAL(20, 2) AS gmv
FROM classed GROUP BY merchant_id
