-- uses: clean_facts
SELECT merchant_id, is_weekend, first(hour ORDER BY n DESC, hour)::INT AS peak_hour, max(n) AS peak_orders,
       sum(n)::BIGINT AS orders
FROM (
    SELECT merchant_id, dayname(order_time) IN ('Friday', 'Saturday') AS is_weekend, hour(order_time) AS hour,
           count(*) AS n
    FROM clean_facts WHERE merchant_id IS NOT NULL AND order_time IS NOT NULL GROUP BY ALL
) GROUP BY ALL
