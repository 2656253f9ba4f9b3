WITH asked AS (
    SELECT DISTINCT user_id, platform
    FROM seller_requests
    WHERE request_type = 'remove_account' AND user_id IS NOT NULL AND platform IN ('ably', 'cafe24')
), remaining AS (
    SELECT * FROM shop_accounts ANTI JOIN asked USING (user_id, platform)
)
SELECT user_id, platform,
       (SELECT count(*) FROM shop_accounts a WHERE a.user_id = asked.user_id AND a.platform = asked.platform)
           AS accounts_removed,
       (SELECT count(*) FROM remaining a WHERE a.user_id = asked.user_id) AS accounts_left,
       IF(platform = 'ably',
          (SELECT count(*) FROM ably_sales o WHERE o.user_id = asked.user_id),
          (SELECT count(*) FROM cafe24_orders o WHERE o.user_id = asked.user_id)) AS order_rows_kept
FROM asked
