-- uses: orders_by_hour
SELECT hour, orders FROM orders_by_hour ORDER BY orders DESC, hour LIMIT 1
