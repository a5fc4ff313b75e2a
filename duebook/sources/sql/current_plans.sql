SELECT DISTINCT ON (plan_id) * FROM (FROM payment_plans UNION ALL BY NAME FROM plan_feed)
ORDER BY plan_id, extracted_at DESC NULLS LAST
