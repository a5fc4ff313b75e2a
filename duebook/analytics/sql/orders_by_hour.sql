-- uses: clean_facts
SELECT *, row_number() OVER (ORDER BY orders DESC, hour) = 1 AS is_peak
FROM (SELECT hour(order_time)::INT AS hour, count(*) AS orders FROM clean_facts WHERE order_time IS NOT NULL GROUP BY 1)
