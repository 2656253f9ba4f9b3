SELECT user_id, mall_id, entity, count(*) AS document_count, count(*) FILTER (NOT is_object) AS corrupt_count,
       count(*) FILTER (is_object AND payload IS NULL) AS refused_count,
       IF(entity = 'product', count(payload), coalesce(sum(json_array_length(payload)), 0))::BIGINT AS record_count
FROM cafe24_payloads
WHERE body IS NOT NULL AND entity IN ('categories', 'products', 'product', 'orders', 'coupons')
GROUP BY user_id, mall_id, entity
