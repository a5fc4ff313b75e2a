-- uses: clean_facts
SELECT customer_id, count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv,
       row_number() OVER (ORDER BY gmv DESC, customer_id) AS position
FROM clean_facts GROUP BY customer_id
