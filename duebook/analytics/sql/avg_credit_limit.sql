-- uses: clean_customers
SELECT city, count(*) AS customers,
       (((sum(credit_limit) * 200)::BIGINT + count(credit_limit)) // (2 * count(credit_limit)) * 0.01)::DECIMAL(10, 2)
           AS avg_credit_limit
FROM clean_customers GROUP BY city
