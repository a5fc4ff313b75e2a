-- uses: clean_repayments
SELECT due_month, duration_months, count(*) AS payments, quantile_disc(delay, 0.5) AS p50,
       quantile_disc(delay, 0.9) AS p90, quantile_disc(delay, 0.99) AS p99
FROM (
    SELECT date_trunc('month', due_date)::DATE AS due_month, duration_months,
           (payment_date::DATE - due_date::DATE)::INT AS delay
    FROM clean_repayments JOIN installments USING (installment_id) LEFT JOIN payment_plans USING (plan_id)
    WHERE amount_paid > 0 AND delay IS NOT NULL
) GROUP BY ALL
