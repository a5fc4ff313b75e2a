-- uses: clean_facts
SELECT merchant_id, merchant_name, category, count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv
FROM clean_facts LEFT JOIN merchants USING (merchant_id) GROUP BY ALL
