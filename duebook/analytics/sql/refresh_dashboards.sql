-- uses: executive_kpis, monthly_trend, merchant_volume, orders_by_hour, top_customers
-- uses: interest_decomposition, merchant_rank_by_year, avg_credit_limit
SELECT dataset, page, row_count, coalesce(total, 0)::DECIMAL(20, 2) AS control_total
FROM (
    SELECT 'executive_kpis' AS dataset, 1 AS page, count(*) AS row_count, sum(gmv) AS total FROM executive_kpis
    UNION ALL SELECT 'monthly_trend', 1, count(*), sum(gmv) FROM monthly_trend
    UNION ALL SELECT 'merchant_volume', 2, count(*), sum(gmv) FROM merchant_volume
    UNION ALL SELECT 'orders_by_hour', 2, count(*), sum(orders)::BIGINT FROM orders_by_hour
    UNION ALL SELECT 'top_customers', 2, count(*), sum(gmv) FROM top_customers
    UNION ALL SELECT 'interest_decomposition', 3, count(*), sum(interest_revenue) FROM interest_decomposition
    UNION ALL SELECT 'merchant_rank_by_year', 3, count(*), sum(revenue) FROM merchant_rank_by_year
    UNION ALL SELECT 'avg_credit_limit', 3, count(*), sum(avg_credit_limit) FROM avg_credit_limit
)
