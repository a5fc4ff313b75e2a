-- uses: clean_facts
SELECT duration_months, interest_rate,
       coalesce(round(sum(total_amount * interest_rate) * 0.01, 2), 0)::DECIMAL(20, 2) AS interest_revenue
FROM clean_facts GROUP BY ALL
