-- uses: clean_facts, clean_customers
SELECT * EXCLUDE (day), year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month,
       dayname(day) IN ('Friday', 'Saturday') AS is_weekend
FROM (
    SELECT clean_facts.*, full_name, city, credit_limit, merchant_name, category, commission_rate,
           if(year(order_time) BETWEEN 2024 AND 2030, order_time, NULL) AS day
    FROM clean_facts JOIN clean_customers USING (customer_id) LEFT JOIN merchants USING (merchant_id)
)
