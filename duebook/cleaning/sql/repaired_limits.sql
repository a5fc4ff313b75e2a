SELECT customer_id, credit_limit AS before, -credit_limit AS after FROM customers WHERE credit_limit < 0
