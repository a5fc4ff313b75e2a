SELECT customer_id, phone_number AS before, replace(phone_number, 'ERR', '00') AS after
FROM customers WHERE contains(phone_number, 'ERR')
