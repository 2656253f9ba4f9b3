SELECT user_id FROM shop_accounts WHERE platform = 'ably' EXCEPT SELECT user_id FROM ably_rejects
