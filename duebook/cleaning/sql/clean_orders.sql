-- uses: mean_order_amount
SELECT order_id, customer_id, merchant_id,
       coalesce(total_amount, (SELECT amount FROM mean_order_amount)) AS total_amount,
       if(order_date < signup_date, signup_date + INTERVAL 1 HOUR, order_date) AS order_date
FROM loan_orders JOIN customers USING (customer_id)
