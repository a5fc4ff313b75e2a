-- uses: clean_facts
SELECT count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv,
       coalesce(round(sum(total_amount * interest_rate) * 0.01, 2), 0)::DECIMAL(20, 2) AS interest_revenue
FROM clean_facts
