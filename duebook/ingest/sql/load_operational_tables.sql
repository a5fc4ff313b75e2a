WITH c AS (
    SELECT customer_id AS id,
           if(length(full_name) > 150 OR length(city) > 50 OR length(phone_number) > 50, 'long', 'ok') AS verdict
    FROM customers
), m AS (
    SELECT merchant_id AS id, if(length(merchant_name) > 100 OR length(category) > 50, 'long', 'ok') AS verdict
    FROM merchants
), a AS (
    SELECT CASE WHEN length(product_name) > 150 THEN 'long'
                WHEN merchant_id IS NULL OR m.verdict = 'ok' THEN 'ok' ELSE 'orphan' END AS verdict
    FROM products LEFT JOIN m ON merchant_id = m.id
), o AS (
    SELECT order_id AS id,
           if((customer_id IS NULL OR c.verdict = 'ok') AND (merchant_id IS NULL OR m.verdict = 'ok'),
              'ok', 'orphan') AS verdict
    FROM loan_orders LEFT JOIN c ON customer_id = c.id LEFT JOIN m ON merchant_id = m.id
), p AS (
    SELECT plan_id AS id, if(order_id IS NULL OR o.verdict = 'ok', 'ok', 'orphan') AS verdict
    FROM payment_plans LEFT JOIN o ON order_id = o.id
), i AS (
    SELECT installment_id AS id,
           CASE WHEN length(installment_status) > 20 THEN 'long'
                WHEN plan_id IS NULL OR p.verdict = 'ok' THEN 'ok' ELSE 'orphan' END AS verdict
    FROM installments LEFT JOIN p ON plan_id = p.id
), r AS (
    SELECT CASE WHEN length(payment_method) > 30 THEN 'long'
                WHEN installment_id IS NULL OR i.verdict = 'ok' THEN 'ok' ELSE 'orphan' END AS verdict
    FROM repayments_log LEFT JOIN i ON installment_id = i.id
), verdicts (table_name, verdict) AS (
    SELECT unnest(['customers', 'merchants', 'products', 'loan_orders', 'payment_plans', 'installments',
                   'repayments_log']), NULL::VARCHAR
    UNION ALL SELECT 'customers', verdict FROM c
    UNION ALL SELECT 'merchants', verdict FROM m
    UNION ALL SELECT 'products', verdict FROM a
    UNION ALL SELECT 'loan_orders', verdict FROM o
    UNION ALL SELECT 'payment_plans', verdict FROM p
    UNION ALL SELECT 'installments', verdict FROM i
    UNION ALL SELECT 'repayments_log', verdict FROM r
)
SELECT table_name, count(verdict) AS rows_read, count(*) FILTER (verdict = 'long') AS too_long,
       count(*) FILTER (verdict = 'orphan') AS orphans, count(*) FILTER (verdict = 'ok') AS rows_loaded
FROM verdicts GROUP BY ALL
