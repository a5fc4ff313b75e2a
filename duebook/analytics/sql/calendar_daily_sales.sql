-- uses: clean_facts
SELECT date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter, month(date_key)::INT AS month,
       monthname(date_key) AS month_name, day(date_key)::INT AS day, (isodow(date_key) % 7 + 1)::INT AS day_of_week,
       dayname(date_key) AS day_name, day_name IN ('Friday', 'Saturday') AS is_weekend,
       count(order_id) AS orders, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv
FROM (SELECT DATE '2024-01-01' + range::INT AS date_key FROM range(2557))
LEFT JOIN clean_facts ON order_time::DATE = date_key
GROUP BY date_key
