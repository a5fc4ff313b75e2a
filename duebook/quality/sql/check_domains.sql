-- uses: flatten_catalog
WITH limits (table_name, column_name, longest) AS (
    VALUES ('customers', 'full_name', 150), ('customers', 'city', 50), ('customers', 'phone_number', 50),
           ('merchants', 'merchant_name', 100), ('merchants', 'category', 50), ('products', 'product_name', 150),
           ('installments', 'installment_status', 20), ('repayments_log', 'payment_method', 30),
           ('catalog_uploads', 'product_name', 150), ('catalog_uploads', 'price', NULL)
), texts (table_name, column_name, text, is_bad_price) AS (
    SELECT 'customers', 'full_name', full_name, false FROM customers
    UNION ALL SELECT 'customers', 'city', city, false FROM customers
    UNION ALL SELECT 'customers', 'phone_number', phone_number, false FROM customers
    UNION ALL SELECT 'merchants', 'merchant_name', merchant_name, false FROM merchants
    UNION ALL SELECT 'merchants', 'category', category, false FROM merchants
    UNION ALL SELECT 'products', 'product_name', product_name, false FROM products
    UNION ALL SELECT 'installments', 'installment_status', installment_status, false FROM installments
    UNION ALL SELECT 'repayments_log', 'payment_method', payment_method, false FROM repayments_log
    UNION ALL SELECT 'catalog_uploads', 'product_name', product_name, false FROM flatten_catalog
    UNION ALL SELECT 'catalog_uploads', 'price', price_as_sent, price IS NULL FROM flatten_catalog
)
SELECT table_name, column_name, count(text) AS values_checked,
       count(text) FILTER (length(text) > longest OR is_bad_price) AS violations,
       max(length(text))::INT AS max_length
FROM limits LEFT JOIN texts USING (table_name, column_name)
GROUP BY ALL
