SELECT user_id, platform, request_type = 'save_account' AS connected, IF(connected, login_id, NULL) AS login_id,
       IF(connected, mall_id, NULL) AS mall_id, request_id AS last_request_id, requested_at AS changed_at,
       count(*) OVER (PARTITION BY user_id, platform) AS request_count
FROM (SELECT DISTINCT * FROM seller_requests)
WHERE request_type IN ('save_account', 'remove_account') AND user_id IS NOT NULL AND platform IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, platform ORDER BY requested_at DESC, request_id DESC) = 1
