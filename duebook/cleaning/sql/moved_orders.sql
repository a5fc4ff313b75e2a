SELECT order_id, order_date AS before, signup_date + INTERVAL 1 HOUR AS after
FROM loan_orders JOIN customers USING (customer_id) WHERE order_date < signup_date
