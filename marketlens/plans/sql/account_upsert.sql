WITH forms AS (
    SELECT user_id, platform, login_id, mall_id, requested_at,
           min(requested_at) OVER (PARTITION BY user_id, platform) AS first_saved
    FROM seller_requests SEMI JOIN sellers USING (user_id)
    WHERE request_type = 'save_account' AND platform IN ('ably', 'cafe24')
    QUALIFY row_number() OVER (PARTITION BY user_id, platform ORDER BY requested_at DESC, request_id DESC) = 1
), targets AS (
    SELECT user_id, platform, account_id, created_at
    FROM shop_accounts SEMI JOIN forms USING (user_id, platform)
    QUALIFY row_number() OVER (PARTITION BY user_id, platform ORDER BY account_id) = 1
)
SELECT user_id, platform, account_id AS old_account_id, login_id, mall_id, created_at, updated_at,
       'unchanged' AS outcome
FROM shop_accounts ANTI JOIN targets USING (account_id)
UNION ALL
SELECT user_id, platform, account_id, login_id, mall_id, coalesce(created_at, first_saved), requested_at,
       IF(account_id IS NULL, 'inserted', 'updated')
FROM forms LEFT JOIN targets USING (user_id, platform)
