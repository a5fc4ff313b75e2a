-- uses: fact_orders, fresh_facts
SELECT order_id,
       CASE WHEN s.order_id IS NULL THEN 'missing' WHEN f.order_id IS NULL THEN 'obsolete' ELSE 'changed' END AS drift,
       if(drift = 'changed', concat_ws(',',
           if(s.customer_id IS DISTINCT FROM f.customer_id, 'customer_id', NULL),
           if(s.merchant_id IS DISTINCT FROM f.merchant_id, 'merchant_id', NULL),
           if(s.total_amount IS DISTINCT FROM f.total_amount, 'total_amount', NULL),
           if(s.order_time IS DISTINCT FROM f.order_time, 'order_date', NULL),
           if(s.duration_months IS DISTINCT FROM f.duration_months, 'duration_months', NULL),
           if(s.interest_rate IS DISTINCT FROM f.interest_rate, 'interest_rate', NULL)), NULL) AS changed_columns,
       s.total_amount AS stored_amount, f.total_amount AS fresh_amount
FROM fact_orders s FULL JOIN fresh_facts f USING (order_id)
WHERE changed_columns IS DISTINCT FROM ''
