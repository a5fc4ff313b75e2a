-- uses: clean_facts
WITH months AS (
    SELECT category, date_trunc('month', order_time)::DATE AS month, coalesce(sum(total_amount), 0) AS gmv
    FROM clean_facts LEFT JOIN merchants USING (merchant_id) WHERE order_time IS NOT NULL GROUP BY ALL
)
SELECT a.category, a.month, a.gmv::DECIMAL(20, 2) AS gmv,
       sum(if(b.month = a.month - INTERVAL 1 MONTH, b.gmv, 0))::DECIMAL(20, 2) AS previous_month_gmv,
       sum(if(b.month = a.month - INTERVAL 1 YEAR, b.gmv, 0))::DECIMAL(20, 2) AS previous_year_gmv,
       sum(if(year(b.month) = year(a.month), b.gmv, 0))::DECIMAL(20, 2) AS ytd_gmv
FROM months a JOIN months b ON a.category IS NOT DISTINCT FROM b.category AND b.month <= a.month
GROUP BY a.category, a.month, a.gmv
