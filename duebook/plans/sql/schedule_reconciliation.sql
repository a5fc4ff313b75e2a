-- uses: installment_schedule
WITH expected AS (
    SELECT plan_id, count(*)::INT AS duration_months, amount AS expected_amount, count(is_booked) AS found
    FROM installment_schedule
    LEFT JOIN (SELECT DISTINCT plan_id, due_date, true AS is_booked FROM installments) USING (plan_id, due_date)
    WHERE due_date IS NOT NULL GROUP BY ALL
)
SELECT plan_id, duration_months, expected_amount, count(installment_id) AS booked,
       duration_months - found AS missing_dates, booked - found AS extra_rows,
       count(installment_id) FILTER (monthly_payment_amount IS DISTINCT FROM expected_amount) AS wrong_amounts
FROM expected LEFT JOIN installments USING (plan_id)
GROUP BY plan_id, duration_months, expected_amount, found
HAVING missing_dates > 0 OR extra_rows > 0 OR wrong_amounts > 0
