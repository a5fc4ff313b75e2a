-- uses: clean_facts
WITH events AS (
    SELECT order_time, duration_months AS n, round(total_amount * interest_rate)::BIGINT AS cents,
           sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS portion, unnest(range(duration_months + 1)) AS m
    FROM clean_facts WHERE order_time IS NOT NULL AND total_amount * interest_rate IS NOT NULL AND duration_months > 0
), months AS (
    SELECT date_trunc('month', order_time + to_days(30 * m::INT))::DATE AS month,
           (sum(if(m = 0, cents, 0))::BIGINT * 0.01)::DECIMAL(20, 2) AS booked,
           (sum(CASE m WHEN 0 THEN 0 WHEN n THEN cents - portion * (n - 1) ELSE portion END)::BIGINT
               * 0.01)::DECIMAL(20, 2) AS earned
    FROM events GROUP BY ALL
)
SELECT *, (sum(booked - earned) OVER (ORDER BY month))::DECIMAL(20, 2) AS deferred FROM months
