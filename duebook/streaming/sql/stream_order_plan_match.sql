-- uses: first_order_versions
SELECT o.order_id, o.extracted_at AS seen_at, plan_id, p.extracted_at AS plan_seen_at, plan_id IS NULL AS timed_out
FROM first_order_versions o ANTI JOIN loan_orders USING (order_id)
LEFT JOIN plan_feed p ON p.order_id = o.order_id
    AND p.extracted_at BETWEEN o.extracted_at - INTERVAL 1 HOUR AND o.extracted_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY p.extracted_at, plan_id) = 1
