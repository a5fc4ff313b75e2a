-- uses: current_customers
SELECT customer_id, n.full_name, n.city, n.credit_limit,
       CASE WHEN o.customer_id IS NULL THEN 'inserted'
            WHEN o.full_name IS DISTINCT FROM n.full_name OR o.city IS DISTINCT FROM n.city
              OR o.credit_limit IS DISTINCT FROM n.credit_limit THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM current_customers n LEFT JOIN customers o USING (customer_id)
