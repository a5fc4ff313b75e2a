-- uses: clean_facts, clean_customers
SELECT grouping(year, category, city, duration_months)::INT AS unused_mask, year, category, city, duration_months,
       count(*) AS orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv,
       coalesce(round(sum(total_amount * interest_rate) * 0.01, 2), 0)::DECIMAL(20, 2) AS interest_revenue
FROM (SELECT *, year(order_time)::INT AS year FROM clean_facts)
JOIN clean_customers USING (customer_id) LEFT JOIN merchants USING (merchant_id)
GROUP BY CUBE (year, category, city, duration_months)
HAVING count(*) > 0
