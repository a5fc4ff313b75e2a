-- uses: clean_repayments
SELECT date_trunc('month', payment_date)::DATE AS month, lower(trim(payment_method, ' ')) AS method,
       count(*) AS payments, coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) AS amount,
       coalesce(sum(amount_paid) FILTER (payment_date::DATE > due_date::DATE), 0)::DECIMAL(20, 2) AS late_amount,
       count(DISTINCT plan_id) AS plans
FROM clean_repayments JOIN installments USING (installment_id) GROUP BY ALL
