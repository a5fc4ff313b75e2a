-- uses: roll_rates
WITH RECURSIVE states AS (
    SELECT unnest(['closed', 'current', '1-30', '31-60', '61-90', '91+']) AS state
), chances AS MATERIALIZED (
    SELECT state AS origin, coalesce(to_state, state) AS destination,
           coalesce(plans / sum(plans) OVER (PARTITION BY state), 1) AS chance
    FROM states LEFT JOIN roll_rates ON from_state = state AND month >= '2025-07-01'
    UNION ALL SELECT state, state, 0 FROM states
), spread (months_ahead, state, expected_plans) AS (
    SELECT 0, state, coalesce(sum(plans), 0)::DOUBLE
    FROM states LEFT JOIN roll_rates ON to_state = state AND month = '2026-06-01' GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, destination, sum(expected_plans * chance)
    FROM spread JOIN chances ON origin = state WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM spread
