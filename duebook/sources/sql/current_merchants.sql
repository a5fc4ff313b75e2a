SELECT DISTINCT ON (merchant_id) * FROM (FROM merchants UNION ALL BY NAME FROM merchant_feed)
ORDER BY merchant_id, extracted_at DESC NULLS LAST
