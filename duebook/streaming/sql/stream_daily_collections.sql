SELECT payment_date::DATE AS day, lower(trim(payment_method, ' ')) AS method, count(*) AS payments,
       sum(greatest(amount_paid, 0))::DECIMAL(20, 2) AS received,
       sum(greatest(-amount_paid, 0))::DECIMAL(20, 2) AS reversed
FROM repayments_log GROUP BY ALL
