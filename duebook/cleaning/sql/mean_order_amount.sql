-- Whole-cent arithmetic, since DuckDB divides decimals as doubles.
SELECT (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) AS amount
FROM (SELECT (sum(total_amount) * 100)::BIGINT AS cents, count(total_amount) AS n FROM loan_orders)
