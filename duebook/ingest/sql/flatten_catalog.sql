WITH entries AS (
    SELECT upload_id, merchant_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM catalog_uploads
)
SELECT upload_id, position::INT AS position, merchant_id, entry.product_name, entry.price AS price_as_sent,
       -- Digits after the third decimal can't change the rounding to cents.
       try_cast(regexp_extract(entry.price, '^ *([+-]?[0-9]+(\.[0-9]{1,3})?)[0-9]* *$', 1) AS DECIMAL(10, 2)) AS price,
       CASE WHEN entry IS NULL THEN 'null_entry'
            WHEN price_as_sent IS NOT NULL AND price IS NULL THEN 'bad_price'
            WHEN length(entry.product_name) > 150 THEN 'name_too_long'
            WHEN merchant_id IS NOT NULL AND merchants.merchant_id IS NULL THEN 'unknown_merchant' END AS reason
FROM entries LEFT JOIN merchants USING (merchant_id)
