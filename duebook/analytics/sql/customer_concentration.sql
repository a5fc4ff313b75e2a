-- uses: customer_values
SELECT customer_id, gmv, position, (sum(gmv) OVER (ORDER BY position))::DECIMAL(20, 2) AS cumulative_gmv,
       cumulative_gmv - gmv < 0.8 * sum(gmv) OVER () AS is_core
FROM customer_values
