-- uses: current_orders, current_merchants
WITH rates AS (FROM merchants UNION ALL BY NAME FROM merchant_feed), looked_up AS (
    SELECT order_id, merchant_id, total_amount, m.commission_rate AS rate_now,
           (SELECT commission_rate FROM rates r
            WHERE r.merchant_id = o.merchant_id AND (r.extracted_at IS NULL OR r.extracted_at <= o.order_date)
            ORDER BY r.extracted_at DESC NULLS LAST LIMIT 1) AS rate_then
    FROM current_orders o LEFT JOIN current_merchants m USING (merchant_id)
    WHERE o.extracted_at IS NOT NULL
)
SELECT order_id, merchant_id, rate_then, rate_now,
       round(total_amount * (rate_now - rate_then) * 0.01, 2)::DECIMAL(20, 2) AS commission_gap
FROM looked_up
