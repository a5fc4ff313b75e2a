-- uses: clean_facts
SELECT (3 - grouping(category) - grouping(merchant_id) - grouping(duration_months))::INT AS level,
       category, merchant_id, duration_months, count(*) AS orders,
       coalesce(round(sum(total_amount * interest_rate) * 0.01, 2), 0)::DECIMAL(20, 2) AS interest_revenue
FROM clean_facts LEFT JOIN merchants USING (merchant_id)
GROUP BY ROLLUP (category, merchant_id, duration_months)
HAVING count(*) > 0
