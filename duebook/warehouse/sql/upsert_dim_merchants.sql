-- uses: current_merchants
SELECT merchant_id, n.merchant_name, n.category, n.commission_rate,
       CASE WHEN o.merchant_id IS NULL THEN 'inserted'
            WHEN o.merchant_name IS DISTINCT FROM n.merchant_name OR o.category IS DISTINCT FROM n.category
              OR o.commission_rate IS DISTINCT FROM n.commission_rate THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM current_merchants n LEFT JOIN merchants o USING (merchant_id)
