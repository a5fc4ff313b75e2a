-- uses: clean_facts
WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM customers WHERE signup_date IS NOT NULL
)
SELECT cohort, date_diff('month', cohort, order_time)::INT AS age, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv
FROM clean_facts JOIN members USING (customer_id) WHERE order_time IS NOT NULL GROUP BY ALL
