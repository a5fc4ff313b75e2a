-- uses: star_join
SELECT if(year IS NULL, NULL, dayname(order_time)) AS day_name, hour(order_time)::INT AS hour, count(*) AS orders
FROM star_join GROUP BY ALL
