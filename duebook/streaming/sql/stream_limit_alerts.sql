-- uses: first_order_versions
SELECT DISTINCT ON (customer_id) * FROM (
    SELECT customer_id, order_id, extracted_at AS alerted_at,
           (sum(coalesce(total_amount, 0)) OVER so_far)::DECIMAL(20, 2) AS spent, abs(credit_limit) AS credit_limit
    FROM (FROM first_order_versions ANTI JOIN loan_orders USING (order_id)) JOIN customers USING (customer_id)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY extracted_at, order_id)
)
WHERE spent > credit_limit ORDER BY customer_id, alerted_at, order_id
