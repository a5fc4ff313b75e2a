SELECT plan_id, m::INT AS installment_number, order_id, order_date + to_days(30 * m::INT) AS due_date,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(10, 2) AS amount
FROM (
    SELECT plan_id, order_id, order_date, duration_months AS n, unnest(generate_series(1, duration_months)) AS m,
           (coalesce(nullif(total_amount, 0), 12000) * 100)::BIGINT AS cents
    FROM payment_plans JOIN loan_orders USING (order_id)
)
