WITH holders AS (SELECT DISTINCT user_id FROM shop_accounts WHERE platform = 'cafe24')
SELECT user_id, entity, response_id, record_no, 'bad_value' AS reason
FROM cafe24_checked_records SEMI JOIN holders USING (user_id)
WHERE NOT sound
UNION ALL
SELECT user_id, entity, response_id, NULL, 'bad_body'
FROM cafe24_payloads SEMI JOIN holders USING (user_id)
WHERE entity IN ('categories', 'products', 'orders', 'coupons', 'product') AND payload IS NULL
UNION ALL
SELECT user_id, entity, NULL, NULL, 'missing'
FROM (SELECT user_id, unnest(['categories', 'products', 'orders', 'coupons']) AS entity FROM holders)
ANTI JOIN cafe24_responses USING (user_id, entity)
