-- uses: fresh_clean_facts, fact_orders
SELECT * FROM fresh_clean_facts ANTI JOIN fact_orders USING (order_id)
