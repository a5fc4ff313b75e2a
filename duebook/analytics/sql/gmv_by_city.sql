-- uses: star_join
SELECT city, category, coalesce(sum(total_amount), 0)::DECIMAL(20, 2) AS gmv FROM star_join GROUP BY ALL
