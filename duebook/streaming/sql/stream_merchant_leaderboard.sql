-- uses: current_orders
SELECT merchant_id, merchant_name, count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS amount,
       (rank() OVER (ORDER BY amount DESC))::INT AS amount_rank
FROM current_orders LEFT JOIN merchants USING (merchant_id)
WHERE extracted_at IS NOT NULL AND merchant_id IS NOT NULL
GROUP BY merchant_id, merchant_name
