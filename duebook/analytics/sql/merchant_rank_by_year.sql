-- uses: clean_facts
WITH revenues AS (
    SELECT measure, year, merchant_id, coalesce(round(sum(total_amount * percent) * 0.01, 2), 0) AS revenue
    FROM (
        SELECT year(order_time)::INT AS year, merchant_id, total_amount,
               unnest(['gmv', 'interest', 'commission']) AS measure,
               unnest([100.00, interest_rate, commission_rate]) AS percent
        FROM clean_facts JOIN merchants USING (merchant_id) WHERE order_time IS NOT NULL
    ) GROUP BY ALL
), ranked AS (
    SELECT *, (rank() OVER (PARTITION BY measure, year ORDER BY revenue DESC))::INT AS revenue_rank FROM revenues
)
SELECT a.measure, a.year, a.merchant_id, a.revenue::DECIMAL(20, 2) AS revenue, a.revenue_rank,
       b.revenue_rank AS previous_rank, b.revenue_rank - a.revenue_rank AS rank_shift
FROM ranked a LEFT JOIN ranked b ON a.measure = b.measure AND a.merchant_id = b.merchant_id AND a.year = b.year + 1
