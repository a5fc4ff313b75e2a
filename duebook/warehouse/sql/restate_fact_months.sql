-- uses: fact_orders, fresh_facts
WITH either AS (
    SELECT * EXCLUDE (is_fresh), bool_or(NOT is_fresh) AS was_there, bool_or(is_fresh) AS is_there
    FROM (SELECT *, false AS is_fresh FROM fact_orders UNION ALL SELECT *, true FROM fresh_facts)
    GROUP BY ALL
)
SELECT coalesce(strftime(order_time, '%Y-%m'), 'none') AS month,
       count(*) FILTER (was_there) AS orders_before,
       coalesce(sum(total_amount) FILTER (was_there), 0)::DECIMAL(20, 2) AS gmv_before,
       count(*) FILTER (is_there) AS orders_after,
       coalesce(sum(total_amount) FILTER (is_there), 0)::DECIMAL(20, 2) AS gmv_after,
       bool_or(was_there <> is_there) AS rewritten
FROM either GROUP BY ALL
