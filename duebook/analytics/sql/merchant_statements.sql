-- uses: clean_facts
SELECT merchant_id, date_trunc('month', order_time)::DATE AS month, count(*) AS orders,
       coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv,
       round(gmv * commission_rate * 0.01, 2)::DECIMAL(20, 2) AS commission,
       (gmv - commission)::DECIMAL(20, 2) AS payout
FROM clean_facts JOIN merchants USING (merchant_id)
WHERE order_time IS NOT NULL
GROUP BY merchant_id, month, commission_rate
