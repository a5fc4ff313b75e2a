-- uses: flatten_catalog
SELECT *, false AS is_new FROM products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM products) + row_number() OVER (ORDER BY upload_id, position),
       merchant_id, product_name, price, true
FROM flatten_catalog WHERE reason IS NULL
