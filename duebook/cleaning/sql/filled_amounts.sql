-- uses: mean_order_amount
SELECT order_id, total_amount AS before, amount AS after
FROM loan_orders JOIN mean_order_amount ON total_amount IS NULL AND amount IS NOT NULL
