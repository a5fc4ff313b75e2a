SELECT installment_id, installment_status AS before, 'active' AS after
FROM installments WHERE coalesce(installment_status, '') NOT IN ('completed', 'active', 'late')
