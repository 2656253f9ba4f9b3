-- Each record of each sound response.
SELECT response_id, user_id, mall_id, entity, generate_subscripts(records, 1)::INTEGER AS record_no,
       unnest(records) AS r
FROM (
    SELECT *, IF(entity = 'product', [payload], json_extract(payload, '$[*]')) AS records
    FROM cafe24_payloads
    WHERE payload IS NOT NULL
)
