-- uses: fresh_facts, current_orders, current_customers
WITH mean AS (
    SELECT (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2)
    FROM (SELECT (sum(total_amount) * 100)::BIGINT AS cents, count(total_amount) AS n FROM current_orders)
), repaired AS (
    SELECT fresh_facts.* REPLACE (
        coalesce(total_amount, (FROM mean)) AS total_amount,
        if(order_time < signup_date, signup_date + INTERVAL 1 HOUR, order_time) AS order_time)
    FROM fresh_facts JOIN current_customers USING (customer_id)
)
SELECT * REPLACE (order_time::DATE AS order_date_key) FROM repaired
