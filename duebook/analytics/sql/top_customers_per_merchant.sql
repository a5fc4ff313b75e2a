-- uses: clean_facts
SELECT merchant_id, customer_id,
       (row_number() OVER (PARTITION BY merchant_id ORDER BY gmv DESC, customer_id))::INT AS position,
       orders, gmv, gmv / nullif(sum(gmv) OVER (PARTITION BY merchant_id), 0) AS share
FROM (
    SELECT merchant_id, customer_id, count(*) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv
    FROM clean_facts WHERE merchant_id IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
