SELECT account_id, a.user_id, username, a.platform, a.mall_id,
       account_id = min(account_id) OVER (PARTITION BY a.user_id, a.platform) AS is_first,
       coalesce(sales_rows, order_rows) > 0 AS has_orders
FROM shop_accounts a JOIN account_statistics USING (account_id)
