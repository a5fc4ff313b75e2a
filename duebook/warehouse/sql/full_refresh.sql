-- uses: fresh_clean_facts, current_merchants
SELECT year(order_time)::INT AS year, category, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv,
       coalesce(round(sum(total_amount * interest_rate) * 0.01, 2), 0)::DECIMAL(20, 2) AS interest_revenue
FROM fresh_clean_facts LEFT JOIN current_merchants USING (merchant_id)
GROUP BY ALL
